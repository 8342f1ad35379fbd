WITH sides AS (
    SELECT hours_studied_range, extracurricular_activities AS side, count(*) AS students,
           avg(exam_score) AS mean, var_samp(exam_score) / count(*) AS squared_error
    FROM {{banded_students}}
    WHERE isfinite(exam_score)
    GROUP BY ALL
)
SELECT hours_studied_range,
       coalesce(active.students, 0) AS students_yes, coalesce(inactive.students, 0) AS students_no,
       active.mean AS avg_yes, inactive.mean AS avg_no, active.mean - inactive.mean AS score_gap,
       sqrt(active.squared_error + inactive.squared_error) AS gap_std_error
FROM (FROM sides WHERE side = 'Yes') active
FULL JOIN (FROM sides WHERE side = 'No') inactive USING (hours_studied_range)
