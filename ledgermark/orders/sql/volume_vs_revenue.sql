SELECT *,
       if(total_quantity IS NULL, NULL, rank() OVER (ORDER BY total_quantity DESC NULLS LAST)) AS quantity_rank,
       if(net_revenue IS NULL, NULL, rank() OVER (ORDER BY net_revenue DESC NULLS LAST)) AS revenue_rank,
       net_revenue::DOUBLE / nullif(total_quantity, 0) AS revenue_per_unit
FROM {{product_line_revenue}}
