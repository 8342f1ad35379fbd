WITH counts (breakdown, group_value, category, order_count) AS (
    SELECT 'client_type_by_warehouse', warehouse, client_type, count(*) FROM order_ledger GROUP BY ALL
    UNION ALL SELECT 'payment_by_client_type', client_type, payment, count(*) FROM order_ledger GROUP BY ALL
)
SELECT *,
       order_count / sum(order_count) OVER same_group AS share_of_group,
       order_count / sum(order_count) OVER (PARTITION BY breakdown) AS share_of_all,
       order_count = max(order_count) OVER same_group AS is_largest
FROM counts
WHERE category IS NOT NULL
WINDOW same_group AS (PARTITION BY breakdown, group_value)
