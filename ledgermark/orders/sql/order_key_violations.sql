SELECT cells[1] AS order_number, count(*) AS record_count, count(DISTINCT cells) AS distinct_versions,
       min(line_id) AS first_line_id
FROM (WITH lines AS (FROM order_csv_lines) FROM {{line_cells}})
WHERE len(cells) = 10
GROUP BY order_number
HAVING order_number IS NULL OR record_count > 1
