WITH exam_records AS MATERIALIZED {{load_students}},
answers AS (
    SELECT 'score_by_study_hours' AS report, row_number() OVER (ORDER BY hours_studied DESC) AS row_no, *
    FROM {{score_by_study_hours}}
    UNION ALL BY NAME
    SELECT 'score_by_study_band' AS report,
           row_number() OVER (ORDER BY avg_exam_score DESC NULLS FIRST, hours_studied_range) AS row_no, *
    FROM {{score_by_study_band}}
    UNION ALL BY NAME
    SELECT 'exam_leaderboard' AS report,
           row_number() OVER (ORDER BY exam_rank, attendance, hours_studied, sleep_hours, tutoring_sessions) AS row_no,
           *
    FROM {{exam_leaderboard}}
    UNION ALL BY NAME
    SELECT 'score_by_tutoring' AS report,
           row_number() OVER (ORDER BY avg_exam_score DESC NULLS FIRST, tutoring_sessions) AS row_no,
           * REPLACE (avg_exam_score::DOUBLE AS avg_exam_score)
    FROM {{score_by_tutoring}}
)
SELECT report, row_no, hours_studied, hours_studied_range, attendance, sleep_hours, tutoring_sessions,
       avg_exam_score, exam_rank
FROM answers
