WITH current_orders AS {{merge_order_feed}}
FROM (WITH order_ledger AS (FROM current_orders) FROM {{top_lines_by_warehouse}})
