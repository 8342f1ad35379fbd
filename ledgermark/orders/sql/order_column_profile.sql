-- Text sorts by itself; other values sort by a number that stands for them.
WITH cells (column_name, value, number) AS (
    SELECT 'order_number', order_number, 0 FROM order_ledger
    UNION ALL SELECT 'order_date', order_date::VARCHAR, order_date - DATE '1970-01-01' FROM order_ledger
    UNION ALL SELECT 'warehouse', warehouse, 0 FROM order_ledger
    UNION ALL SELECT 'client_type', client_type, 0 FROM order_ledger
    UNION ALL SELECT 'product_line', product_line, 0 FROM order_ledger
    UNION ALL SELECT 'quantity', quantity::VARCHAR, quantity FROM order_ledger
    UNION ALL SELECT 'unit_price', unit_price::VARCHAR, unit_price FROM order_ledger
    UNION ALL SELECT 'total', total::VARCHAR, total FROM order_ledger
    UNION ALL SELECT 'payment', payment, 0 FROM order_ledger
    UNION ALL SELECT 'payment_fee', payment_fee::VARCHAR, payment_fee FROM order_ledger
), counts AS (
    SELECT *, count(*) - count(value) AS nulls, count(value) AS frequency FROM cells GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(nulls), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       any_value(value ORDER BY number, value) AS min_value,
       any_value(value ORDER BY number DESC, value DESC) AS max_value,
       any_value(value ORDER BY frequency DESC, number, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE order_ledger))
LEFT JOIN counts USING (column_name)
GROUP BY column_name
