WITH records AS (
    SELECT file_name,
           line_id > min(line_id) OVER (PARTITION BY line_no, regexp_replace(raw_line, '\r$', '')) AS is_copy
    FROM exam_csv_lines
    WHERE line_no <> 1 AND raw_line NOT IN ('', chr(13))
)
SELECT file_name, count(*) AS record_count, count(*) FILTER (is_copy) AS copied_records,
       copied_records / record_count AS copied_share
FROM records
GROUP BY file_name
HAVING copied_share >= 0.5
