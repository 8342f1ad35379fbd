WITH counts AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (coalesce(hours_studied, 0) < 1) AS hours_misbanded,
           count(*) FILTER (attendance NOT BETWEEN 0 AND 100) AS attendance_range,
           count(*) FILTER (sleep_hours NOT BETWEEN 0 AND 24) AS sleep_range,
           count(*) FILTER (tutoring_sessions < 0) AS tutoring_negative,
           count(*) FILTER (extracurricular_activities NOT IN ('Yes', 'No')) AS extracurricular_label,
           count(*) FILTER (teacher_quality NOT IN ('Low', 'Medium', 'High')) AS teacher_label,
           count(*) FILTER (isfinite(exam_score) IS NOT TRUE) AS score_missing,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_records)) AS repeated_row
    FROM exam_records
)
SELECT rule, failed_rows, failed_rows / nullif(all_rows, 0) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME rule VALUE failed_rows)
