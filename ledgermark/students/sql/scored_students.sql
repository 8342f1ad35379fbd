-- The students with a finite score, with NaN and infinite factors as null.
SELECT * REPLACE (
           if(isfinite(attendance), attendance, NULL) AS attendance,
           if(isfinite(sleep_hours), sleep_hours, NULL) AS sleep_hours,
           if(isfinite(previous_scores), previous_scores, NULL) AS previous_scores)
FROM exam_records
WHERE isfinite(exam_score)
