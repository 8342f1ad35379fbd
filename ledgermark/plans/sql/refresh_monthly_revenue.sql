SELECT warehouse, product_line, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
       (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM {{merge_order_feed}}
GROUP BY ALL
