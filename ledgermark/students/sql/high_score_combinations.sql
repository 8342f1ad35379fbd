-- Each number from 1 to 63 picks a subset of the six traits by its bits.
WITH students AS (
    SELECT (rank() OVER (ORDER BY exam_score DESC) - 1) * 10 < count(*) OVER () AS is_top,
           ['attendance=' || (floor(attendance / 10) * 10)::HUGEINT,
            'extracurricular_activities=' || extracurricular_activities,
            'hours_studied=' || (floor(hours_studied / 5) * 5)::HUGEINT,
            'sleep_hours=' || floor(sleep_hours)::HUGEINT,
            'teacher_quality=' || teacher_quality,
            'tutoring_sessions=' || tutoring_sessions] AS all_traits
    FROM {{scored_students}}
), subsets AS (
    SELECT is_top, [all_traits[i + 1] FOR i IN range(6) IF (bits >> i) & 1 = 1] AS chosen
    FROM (SELECT *, unnest([n FOR n IN range(1, 64) IF bit_count(n) <= 3]) AS bits FROM students)
)
SELECT array_to_string(chosen, ' & ') AS combination, len(chosen)::INTEGER AS traits, count(*) AS students,
       count(*) FILTER (is_top) AS top_students,
       avg(is_top::INTEGER) / (SELECT avg(is_top::INTEGER) FROM students) AS lift
FROM subsets
WHERE list_count(chosen) = len(chosen)
GROUP BY chosen
HAVING count(*) >= 0.005 * (SELECT count(*) FROM students)
