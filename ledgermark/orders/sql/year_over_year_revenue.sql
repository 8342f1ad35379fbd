WITH months AS {{history_months}}
SELECT this.*, earlier.net_revenue AS prior_year_revenue,
       (this.net_revenue - earlier.net_revenue)::DECIMAL(18, 2) AS revenue_change,
       if(earlier.net_revenue > 0, revenue_change::DOUBLE / earlier.net_revenue::DOUBLE, NULL) AS growth
FROM months this
LEFT JOIN months earlier
       ON earlier.warehouse IS NOT DISTINCT FROM this.warehouse
      AND earlier.product_line IS NOT DISTINCT FROM this.product_line
      AND earlier.month_start + INTERVAL 1 YEAR = this.month_start
