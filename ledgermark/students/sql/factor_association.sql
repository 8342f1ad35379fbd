WITH scored AS {{scored_students}},
pairs AS (
    UNPIVOT scored
    ON hours_studied, attendance, sleep_hours, previous_scores, tutoring_sessions, physical_activity
    INTO NAME factor VALUE x
)
SELECT factor, count(x) AS students,
       CASE WHEN count(DISTINCT x) < 2 THEN NULL
            WHEN count(DISTINCT exam_score) < 2 THEN 0
            ELSE regr_slope(exam_score, x) END AS slope,
       if(least(count(DISTINCT x), count(DISTINCT exam_score)) < 2, NULL, corr(exam_score, x)) AS correlation,
       CASE sign(slope) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'none' END AS direction
FROM (
    SELECT column_name AS factor
    FROM (DESCRIBE exam_records)
    WHERE column_type <> 'VARCHAR' AND column_name <> 'exam_score'
)
LEFT JOIN pairs USING (factor)
GROUP BY factor
