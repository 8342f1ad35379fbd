WITH states AS (
    SELECT *, row(order_date, warehouse, client_type, product_line, quantity, unit_price, total, payment, payment_fee)
              AS content
    FROM (SELECT * FROM order_ledger UNION BY NAME SELECT * FROM order_feed WHERE order_number IS NOT NULL)
), openers AS (
    SELECT * EXCLUDE (content)
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_number ORDER BY message_id NULLS FIRST)
)
SELECT * EXCLUDE (message_id, sent_at),
       row_number() OVER in_turn AS version_no,
       message_id AS from_message_id, lead(message_id) OVER in_turn AS to_message_id,
       sent_at AS valid_from, lead(sent_at) OVER in_turn AS valid_to,
       to_message_id IS NULL AS is_current
FROM openers
WINDOW in_turn AS (PARTITION BY order_number ORDER BY message_id NULLS FIRST)
