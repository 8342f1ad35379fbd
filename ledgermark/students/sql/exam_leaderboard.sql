SELECT *
FROM {{exam_rank_all}}
ORDER BY exam_rank, attendance NULLS LAST, hours_studied NULLS LAST, sleep_hours NULLS LAST,
         tutoring_sessions NULLS LAST
LIMIT 30
