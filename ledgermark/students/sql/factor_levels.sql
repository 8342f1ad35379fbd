-- One row per scored student and factor.
SELECT factor, level, exam_score
FROM (
    SELECT * REPLACE (
               hours_studied::VARCHAR AS hours_studied,
               floor(attendance)::HUGEINT::VARCHAR AS attendance,
               floor(sleep_hours)::HUGEINT::VARCHAR AS sleep_hours,
               floor(previous_scores)::HUGEINT::VARCHAR AS previous_scores,
               tutoring_sessions::VARCHAR AS tutoring_sessions,
               physical_activity::VARCHAR AS physical_activity)
    FROM {{scored_students}}
) UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (exam_score))))
