SELECT DISTINCT warehouse, product_line, order_date,
       count(*) OVER same_day AS order_count,
       (sum(total) OVER same_day - sum(payment_fee) OVER same_day)::DECIMAL(18, 2) AS net_revenue,
       count(*) OVER span AS order_count_28d,
       (sum(total) OVER span - sum(payment_fee) OVER span)::DECIMAL(18, 2) AS net_revenue_28d
FROM order_history
WHERE order_date IS NOT NULL
WINDOW same_day AS (PARTITION BY warehouse, product_line, order_date),
       span AS (PARTITION BY warehouse, product_line ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)
