SELECT * EXCLUDE (line_id, file_name, is_repeat)
FROM {{valid_order_lines}}
WHERE NOT is_repeat
