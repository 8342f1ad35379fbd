SELECT product_line, warehouse, (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM order_ledger
GROUP BY ALL
