WITH compared AS (
    SELECT tutoring_sessions, exam_score - avg(exam_score) FILTER (tutoring_sessions = 0) OVER alike AS gain
    FROM {{scored_students}}
    WHERE previous_scores IS NOT NULL
    WINDOW alike AS (PARTITION BY family_income, teacher_quality, floor(previous_scores / 5))
)
SELECT tutoring_sessions, count(*) AS students, count(gain) AS matched_students, avg(gain) AS avg_gain
FROM compared
WHERE tutoring_sessions > 0
GROUP BY ALL
