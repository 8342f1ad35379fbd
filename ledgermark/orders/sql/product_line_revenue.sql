SELECT product_line,
       sum(quantity)::BIGINT AS total_quantity,
       (sum(total) - sum(payment_fee))::DECIMAL(18, 2) AS net_revenue
FROM order_ledger
GROUP BY ALL
ORDER BY net_revenue DESC NULLS FIRST, product_line NULLS LAST
