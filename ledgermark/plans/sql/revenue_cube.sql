SELECT grouping(warehouse, product_line, client_type, month_start)::INTEGER AS totalled_over,
       warehouse, product_line, client_type, month_start, count(*) AS order_count,
       sum(quantity)::BIGINT AS total_quantity, (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM order_ledger)
GROUP BY CUBE (warehouse, product_line, client_type, month_start)
HAVING count(*) > 0
