SELECT factor, level, students, avg_exam_score
FROM {{score_by_factor_level}}
WHERE level IS NOT NULL
QUALIFY max(avg_exam_score) OVER (PARTITION BY factor) - avg_exam_score <= 1e-9
