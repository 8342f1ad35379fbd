SELECT product_line, total_quantity AS total_ordered
FROM {{product_line_revenue}}
ORDER BY total_ordered DESC NULLS FIRST, product_line NULLS LAST
LIMIT 1
