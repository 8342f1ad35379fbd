WITH calendar AS (
    SELECT generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH) AS months
    FROM order_history
)
SELECT warehouse, product_line, unnest((SELECT months FROM calendar))::DATE AS month_start
FROM (SELECT DISTINCT warehouse, product_line FROM order_history)
EXCEPT
SELECT warehouse, product_line, month_start FROM {{history_months}}
