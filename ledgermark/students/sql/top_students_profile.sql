WITH best AS (
    SELECT *
    FROM {{scored_students}}
    ORDER BY exam_score DESC, attendance NULLS LAST, hours_studied NULLS LAST, sleep_hours NULLS LAST,
             tutoring_sessions NULLS LAST
    LIMIT 30
)
SELECT attribute, count(value) AS students, min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest(['attendance', 'hours_studied', 'sleep_hours', 'tutoring_sessions']) AS attribute)
LEFT JOIN (UNPIVOT best ON attendance, hours_studied, sleep_hours, tutoring_sessions INTO NAME attribute VALUE value)
    USING (attribute)
GROUP BY attribute
