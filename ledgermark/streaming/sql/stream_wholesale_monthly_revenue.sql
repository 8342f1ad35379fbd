SELECT product_line,
       CASE month(order_date) WHEN 6 THEN 'June' WHEN 7 THEN 'July' ELSE 'August' END AS month,
       warehouse, count(*) AS order_count, (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM {{stream_current_orders}}
WHERE client_type = 'Wholesale'
GROUP BY ALL
