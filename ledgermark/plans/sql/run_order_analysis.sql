-- Each report row becomes a list of values; "kinds" says which of them are text (t) and which numbers (n).
WITH order_ledger AS MATERIALIZED {{load_orders}},
layouts (report, kinds, header) AS (VALUES
    ('wholesale_monthly_revenue', 'tttn', 'product_line month warehouse net_revenue'),
    ('warehouse_revenue', 'tn', 'warehouse net_revenue'),
    ('top_lines_by_warehouse', 'ttnn', 'product_line warehouse net_revenue rank_product'),
    ('worst_lines_by_warehouse', 'ttn', 'product_line warehouse net_revenue'),
    ('product_line_revenue', 'tnn', 'product_line total_quantity net_revenue'),
    ('quantity_extremes_by_warehouse', 'ttnnn',
     'warehouse product_line average_price total_quantity_ordered highest_ranking'),
    ('most_ordered_line', 'tn', 'product_line total_ordered'),
    ('client_distribution', 'ttn', 'warehouse client_type number_of_orders'),
    ('payment_distribution', 'ttnn', 'client_type payment payment_fee number_of_orders'),
    ('monthly_revenue_trend', 'tttnnn', 'warehouse product_line month net_revenue prev_revenue change_trend')
), answers (report, cells) AS (
    SELECT 'wholesale_monthly_revenue', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{wholesale_monthly_revenue}}
    UNION ALL SELECT 'warehouse_revenue', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{warehouse_revenue}}
    UNION ALL SELECT 'top_lines_by_warehouse', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{top_lines_by_warehouse}}
    UNION ALL SELECT 'worst_lines_by_warehouse', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{worst_lines_by_warehouse}}
    UNION ALL SELECT 'product_line_revenue', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{product_line_revenue}}
    UNION ALL SELECT 'quantity_extremes_by_warehouse', [UNPACK(COLUMNS(*)::VARCHAR)]
              FROM {{quantity_extremes_by_warehouse}}
    UNION ALL SELECT 'most_ordered_line', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{most_ordered_line}}
    UNION ALL SELECT 'client_distribution', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{client_distribution}}
    UNION ALL SELECT 'payment_distribution', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{payment_distribution}}
    UNION ALL SELECT 'monthly_revenue_trend', [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{monthly_revenue_trend}}
)
SELECT report, '"' || replace(header, ' ', '","') || '"' AS csv_line FROM layouts
UNION ALL
SELECT report,
       array_to_string([coalesce(if(kinds[i] = 't', '"' || replace(cell, '"', '""') || '"', cell), 'NULL')
                        FOR cell, i IN cells], ',')
FROM answers
JOIN layouts USING (report)
