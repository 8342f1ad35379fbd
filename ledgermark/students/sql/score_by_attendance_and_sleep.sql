SELECT if(attendance BETWEEN 0 AND 100, floor(attendance / 10) * 10, NULL)::INTEGER AS attendance_from,
       if(sleep_hours BETWEEN 0 AND 24, floor(sleep_hours), NULL)::INTEGER AS sleep_from,
       teacher_quality, count(*) AS students, avg(exam_score) AS avg_exam_score,
       median(exam_score) AS median_exam_score
FROM {{scored_students}}
GROUP BY ALL
