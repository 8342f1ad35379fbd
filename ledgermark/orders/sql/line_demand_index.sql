WITH sold AS (
    SELECT warehouse, product_line, sum(quantity)::BIGINT AS units FROM order_ledger WHERE quantity > 0 GROUP BY ALL
)
SELECT *,
       units / sum(units) OVER (PARTITION BY warehouse) AS share_of_warehouse,
       units / sum(units) OVER (PARTITION BY product_line) AS share_of_line,
       share_of_warehouse / (sum(units) OVER (PARTITION BY product_line) / sum(units) OVER ()) AS demand_index
FROM sold
