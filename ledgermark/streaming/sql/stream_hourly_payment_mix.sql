SELECT timezone('UTC', date_trunc('hour', sent_utc)) AS hour_start, client_type, payment, count(*) AS messages,
       count(*) FILTER (sent_utc::DATE > order_date) AS late_messages, sum(total)::DECIMAL(18, 2) AS gross_amount
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(sent_at)) AS sent_utc FROM order_feed)
WHERE sent_at IS NOT NULL
GROUP BY ALL
