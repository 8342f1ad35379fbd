-- DuckDB divides decimals as doubles, so the mean is taken in whole millionths.
WITH sums AS (
    SELECT tutoring_sessions, sum(millionths) AS points, nullif(count(millionths), 0) * 10000 AS parts
    FROM (
        SELECT *, (if(isfinite(exam_score), exam_score, NULL)::DECIMAL(24, 6) * 1000000)::HUGEINT AS millionths
        FROM exam_records
    )
    GROUP BY ALL
)
SELECT tutoring_sessions,
       ((sign(points) * ((2 * abs(points) + parts) // (2 * parts)))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_exam_score
FROM sums
ORDER BY avg_exam_score DESC NULLS FIRST, tutoring_sessions NULLS LAST
