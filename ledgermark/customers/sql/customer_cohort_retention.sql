WITH dated AS (
    SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY o_custkey) AS cohort_month
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT cohort_month, month_start, datediff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT o_custkey) AS active_customers, count(*) AS order_count, active_customers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT o_custkey) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
