WITH months AS {{history_months}}
SELECT this.*, earlier.net_revenue AS prev_revenue,
       (this.net_revenue - earlier.net_revenue)::DECIMAL(18, 2) AS change_trend
FROM months this
LEFT JOIN months earlier
       ON earlier.warehouse IS NOT DISTINCT FROM this.warehouse
      AND earlier.product_line IS NOT DISTINCT FROM this.product_line
      AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
