SELECT hours_studied, avg(exam_score) AS avg_exam_score
FROM exam_records
WHERE hours_studied > 10 AND extracurricular_activities = 'Yes'
GROUP BY ALL
ORDER BY ALL DESC
