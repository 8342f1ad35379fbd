SELECT order_number,
       row_number() OVER (ORDER BY warehouse NULLS LAST, total DESC NULLS FIRST, order_number) AS row_no,
       array_to_string([coalesce(cell, 'NULL') FOR cell IN [
           '"' || replace(order_number, '"', '""') || '"',
           '"' || order_date || '"',
           '"' || replace(warehouse, '"', '""') || '"',
           '"' || replace(client_type, '"', '""') || '"',
           '"' || replace(product_line, '"', '""') || '"',
           quantity::VARCHAR,
           unit_price::VARCHAR,
           total::VARCHAR,
           '"' || replace(payment, '"', '""') || '"',
           payment_fee::VARCHAR]], ',') AS csv_line
FROM order_ledger
