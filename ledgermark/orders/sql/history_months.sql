SELECT warehouse, product_line, date_trunc('month', order_date)::DATE AS month_start,
       (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM order_history
WHERE order_date IS NOT NULL
GROUP BY ALL
