SELECT order_number, warehouse, product_line, total,
       rank() OVER (PARTITION BY warehouse ORDER BY total DESC) <= 3 AS is_highest,
       rank() OVER (PARTITION BY warehouse ORDER BY total) <= 3 AS is_lowest
FROM order_ledger
WHERE total IS NOT NULL
QUALIFY is_highest OR is_lowest
