SELECT factor, level, count(*) AS students, avg(exam_score) AS avg_exam_score,
       stddev_samp(exam_score) AS score_stddev
FROM {{factor_levels}}
GROUP BY ALL
