SELECT order_number, sent.last_message_id AS message_id,
       concat_ws(',',
           if(sent.order_date IS DISTINCT FROM kept.order_date, 'order_date', NULL),
           if(sent.warehouse IS DISTINCT FROM kept.warehouse, 'warehouse', NULL),
           if(sent.client_type IS DISTINCT FROM kept.client_type, 'client_type', NULL),
           if(sent.product_line IS DISTINCT FROM kept.product_line, 'product_line', NULL),
           if(sent.quantity IS DISTINCT FROM kept.quantity, 'quantity', NULL),
           if(sent.unit_price IS DISTINCT FROM kept.unit_price, 'unit_price', NULL),
           if(sent.total IS DISTINCT FROM kept.total, 'total', NULL),
           if(sent.payment IS DISTINCT FROM kept.payment, 'payment', NULL),
           if(sent.payment_fee IS DISTINCT FROM kept.payment_fee, 'payment_fee', NULL)) AS changed_columns,
       sent.total::DECIMAL(17, 2) - kept.total AS total_change
FROM {{stream_current_orders}} sent
JOIN order_ledger kept USING (order_number)
