WITH running AS (
    SELECT *, row_number() OVER best_first AS position, sum(net_revenue) OVER best_first AS earned,
           sum(net_revenue) OVER () AS overall
    FROM {{warehouse_revenue}}
    WHERE net_revenue > 0
    WINDOW best_first AS (ORDER BY net_revenue DESC, warehouse NULLS LAST)
)
SELECT warehouse, net_revenue, position, earned::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN earned - net_revenue < 0.80 * overall THEN 'A'
            WHEN earned - net_revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS revenue_class
FROM running
