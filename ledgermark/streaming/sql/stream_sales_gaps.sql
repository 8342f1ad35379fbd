SELECT warehouse, product_line, sent_at AS gap_start,
       lead(sent_at) OVER (PARTITION BY warehouse, product_line ORDER BY sent_at) AS gap_end
FROM (SELECT DISTINCT warehouse, product_line, sent_at FROM order_feed WHERE sent_at IS NOT NULL)
QUALIFY epoch_us(coalesce(gap_end, max(sent_at) OVER ())) - epoch_us(gap_start) > 72 * 3600000000
