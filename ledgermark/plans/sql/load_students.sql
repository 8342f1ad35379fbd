WITH lines AS (FROM exam_csv_lines)
SELECT line_id, cells[1]::INTEGER AS hours_studied, cells[2]::DOUBLE AS attendance, cells[3] AS parental_involvement,
       cells[4] AS access_to_resources, cells[5] AS extracurricular_activities, cells[6]::DOUBLE AS sleep_hours,
       cells[7]::DOUBLE AS previous_scores, cells[8] AS motivation_level, cells[9] AS internet_access,
       cells[10]::INTEGER AS tutoring_sessions, cells[11] AS family_income, cells[12] AS teacher_quality,
       cells[13] AS school_type, cells[14] AS peer_influence, cells[15]::INTEGER AS physical_activity,
       cells[16] AS learning_disabilities, cells[17] AS parental_education_level, cells[18] AS distance_from_home,
       cells[19] AS gender, cells[20]::DOUBLE AS exam_score
FROM {{line_cells}}
ANTI JOIN {{validate_student_columns}} USING (line_id)
