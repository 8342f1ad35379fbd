SELECT *
FROM {{series_revenue}}
QUALIFY net_revenue IS NOT DISTINCT FROM min(net_revenue) OVER (PARTITION BY warehouse)
