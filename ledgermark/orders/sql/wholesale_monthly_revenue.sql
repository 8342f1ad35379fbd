SELECT product_line,
       CASE month(order_date) WHEN 6 THEN 'June' WHEN 7 THEN 'July' ELSE 'August' END AS month,
       warehouse,
       (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM order_ledger
WHERE client_type = 'Wholesale'
GROUP BY ALL
ORDER BY warehouse NULLS LAST, product_line NULLS LAST, month
