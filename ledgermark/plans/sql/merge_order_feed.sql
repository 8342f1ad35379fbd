SELECT * EXCLUDE (versions) FROM {{stream_current_orders}}
UNION ALL
SELECT *, NULL FROM order_ledger ANTI JOIN order_feed USING (order_number)
