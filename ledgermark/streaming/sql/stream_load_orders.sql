SELECT lines.file_name, count(*) AS line_count,
       count(*) FILTER (line_no = 1 OR raw_line IN ('', chr(13))) AS skipped,
       count(*) FILTER (line_id IN (SELECT line_id FROM {{validate_order_columns}})) AS invalid,
       count(*) FILTER (is_repeat) AS repeated,
       count(*) FILTER (NOT is_repeat) AS loaded
FROM order_csv_lines lines
LEFT JOIN {{valid_order_lines}} USING (line_id)
GROUP BY lines.file_name
