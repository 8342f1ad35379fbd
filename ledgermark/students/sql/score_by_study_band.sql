SELECT hours_studied_range, avg(exam_score) AS avg_exam_score
FROM {{banded_students}}
GROUP BY ALL
ORDER BY avg_exam_score DESC NULLS FIRST, hours_studied_range
