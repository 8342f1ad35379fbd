WITH customers AS (
    SELECT o_custkey AS customer_id, count(*) AS order_count, max(o_orderdate)::DATE AS last_order_date,
           (max(last_order_date) OVER () - last_order_date)::INTEGER AS recency_days,
           coalesce(sum(try_cast(o_totalprice AS DECIMAL(18, 2))), 0) AS revenue
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY o_custkey
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM customers
