SELECT school_type, attendance, hours_studied, sleep_hours, tutoring_sessions,
       if(isfinite(exam_score), 100 * cume_dist() OVER peers, NULL) AS exam_percentile
FROM exam_records
WINDOW peers AS (PARTITION BY school_type, isfinite(exam_score) ORDER BY exam_score)
