SELECT warehouse, client_type, count(client_type) AS number_of_orders
FROM order_ledger
GROUP BY ALL
ORDER BY ALL NULLS LAST
