SELECT warehouse, product_line, client_type, date_trunc('month', order_date)::DATE AS month_start,
       sum(total)::DECIMAL(18, 2) AS gross_revenue,
       (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue,
       round(sum(total) - sum(total * payment_fee), 2)::DECIMAL(18, 2) AS net_revenue_at_rate,
       (net_revenue - net_revenue_at_rate)::DECIMAL(18, 2) AS overstatement
FROM order_ledger
GROUP BY warehouse, product_line, client_type, month_start
