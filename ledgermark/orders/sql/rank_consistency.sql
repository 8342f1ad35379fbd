WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY warehouse, month ORDER BY net_revenue DESC) AS place
    FROM {{wholesale_monthly_revenue}}
    WHERE net_revenue IS NOT NULL
)
SELECT warehouse, product_line, count(*) AS months_ranked,
       min(place) AS best_rank, max(place) AS worst_rank, avg(place) AS mean_rank
FROM ranked
GROUP BY ALL
