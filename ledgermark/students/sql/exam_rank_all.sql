SELECT attendance, hours_studied, sleep_hours, tutoring_sessions,
       dense_rank() OVER (ORDER BY exam_score DESC NULLS FIRST) AS exam_rank
FROM exam_records
