SELECT *
FROM {{wholesale_monthly_revenue}}
QUALIFY net_revenue = max(net_revenue) OVER ()
