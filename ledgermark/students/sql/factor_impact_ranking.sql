WITH cells AS (
    SELECT *, avg(exam_score) OVER (PARTITION BY factor, level) AS level_mean,
           avg(exam_score) OVER (PARTITION BY factor) AS factor_mean
    FROM {{factor_levels}}
    WHERE level IS NOT NULL
), shares AS MATERIALIZED (
    SELECT factor, count(level) AS students, count(DISTINCT level) AS levels,
           if(count(DISTINCT exam_score) > 1,
              sum((level_mean - factor_mean) ** 2) / sum((exam_score - factor_mean) ** 2), NULL) AS variance_share
    FROM (SELECT column_name AS factor FROM (DESCRIBE exam_records) WHERE column_name <> 'exam_score')
    LEFT JOIN cells USING (factor)
    GROUP BY factor
)
SELECT *,
       if(variance_share IS NULL, NULL,
          1 + (SELECT count(*) FROM shares other WHERE other.variance_share - this.variance_share > 1e-9))
           AS impact_rank
FROM shares this
