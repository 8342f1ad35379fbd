WITH lines AS (FROM order_csv_lines)
SELECT line_id, file_name, line_id > min(line_id) OVER (PARTITION BY cells[1]) AS is_repeat,
       cells[1] AS order_number, cells[2]::DATE AS order_date, cells[3] AS warehouse, cells[4] AS client_type,
       cells[5] AS product_line, cells[6]::INTEGER AS quantity, cells[7]::DECIMAL(6, 2) AS unit_price,
       cells[8]::DECIMAL(6, 2) AS total, cells[9] AS payment, cells[10]::DECIMAL(6, 2) AS payment_fee
FROM {{line_cells}}
ANTI JOIN {{validate_order_columns}} USING (line_id)
