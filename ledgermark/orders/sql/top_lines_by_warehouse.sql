SELECT *, rank() OVER best_first AS rank_product
FROM {{series_revenue}}
WINDOW best_first AS (PARTITION BY warehouse ORDER BY net_revenue DESC NULLS FIRST)
QUALIFY rank_product <= 3
