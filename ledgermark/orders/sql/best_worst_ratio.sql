WITH lines AS {{product_line_revenue}},
items (comparison, item, value) AS (
    SELECT 'line_revenue', product_line, net_revenue FROM lines
    UNION ALL SELECT 'line_quantity', product_line, total_quantity::DECIMAL(18, 2) FROM lines
    UNION ALL SELECT 'warehouse_revenue', warehouse, net_revenue FROM {{warehouse_revenue}}
)
SELECT comparison,
       first(item ORDER BY value DESC, item NULLS LAST) AS best_item,
       max(value) AS best_value,
       first(item ORDER BY value, item NULLS LAST) AS worst_item,
       min(value) AS worst_value,
       best_value::DOUBLE / nullif(worst_value, 0)::DOUBLE AS ratio
FROM items
WHERE value IS NOT NULL
GROUP BY comparison
