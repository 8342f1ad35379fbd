SELECT hours_studied_range, count(*) AS students, avg(exam_score) AS avg_exam_score
FROM {{banded_students}}
GROUP BY ALL
