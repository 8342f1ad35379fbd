SELECT * EXCLUDE (precedence)
FROM (
    SELECT *, 'history' AS source, 1 AS precedence FROM order_history
    UNION ALL SELECT *, 'files', 2 FROM {{load_orders}}
    UNION ALL SELECT *, 'ledger', 3 FROM order_ledger
    UNION ALL SELECT * EXCLUDE (last_message_id, versions), 'feed', 4 FROM {{stream_current_orders}}
)
QUALIFY precedence = max(precedence) OVER (PARTITION BY order_number)
