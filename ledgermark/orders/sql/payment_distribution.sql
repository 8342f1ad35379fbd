SELECT client_type, payment, payment_fee, count(payment) AS number_of_orders
FROM order_ledger
GROUP BY ALL
ORDER BY ALL NULLS LAST
