WITH bands AS (
    SELECT hours_studied // 5 * 5 AS hours_from, count(*) AS students, avg(hours_studied) AS avg_hours,
           avg(exam_score) AS avg_exam_score, var_samp(exam_score) / count(*) AS squared_error
    FROM {{scored_students}}
    WHERE hours_studied BETWEEN 0 AND 168
    GROUP BY ALL
)
SELECT band.* EXCLUDE (squared_error),
       (band.avg_exam_score - below.avg_exam_score) / (band.avg_hours - below.avg_hours) AS gain_per_hour,
       sqrt(band.squared_error + below.squared_error) / (band.avg_hours - below.avg_hours) AS gain_std_error
FROM bands band
ASOF LEFT JOIN bands below ON band.hours_from > below.hours_from
