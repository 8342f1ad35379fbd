SELECT * EXCLUDE (message_id, sent_at), message_id AS last_message_id,
       count(*) OVER (PARTITION BY order_number) AS versions
FROM (SELECT DISTINCT * FROM order_feed)
WHERE order_number IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY order_number)
