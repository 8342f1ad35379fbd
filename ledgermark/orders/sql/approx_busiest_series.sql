SELECT warehouse, product_line, count(*) AS approx_orders
FROM order_ledger
GROUP BY ALL
HAVING approx_orders >= 0.005 * (SELECT count(*) FROM order_ledger)
