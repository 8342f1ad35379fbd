SELECT grouping(school_type, parental_education_level, internet_access, teacher_quality)::INTEGER AS totalled_over,
       school_type, parental_education_level, internet_access, teacher_quality,
       count(*) AS students, avg(exam_score) AS avg_exam_score
FROM {{scored_students}}
GROUP BY CUBE (school_type, parental_education_level, internet_access, teacher_quality)
HAVING count(*) > 0
