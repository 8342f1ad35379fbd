WITH months AS (
    SELECT warehouse, product_line, month(order_date) AS position, rpad(monthname(order_date), 9, ' ') AS month,
           (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
    FROM order_ledger
    GROUP BY ALL
)
SELECT * EXCLUDE (position),
       lag(net_revenue) OVER series AS prev_revenue,
       (net_revenue - prev_revenue)::DECIMAL(18, 2) AS change_trend
FROM months
WINDOW series AS (PARTITION BY warehouse, product_line ORDER BY position NULLS LAST)
ORDER BY warehouse NULLS LAST, product_line NULLS LAST, position NULLS LAST
