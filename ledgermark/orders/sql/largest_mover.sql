WITH changes AS (
    SELECT warehouse, month_start, product_line,
           lag(month_start) OVER series AS prev_month_start,
           (net_revenue - lag(net_revenue) OVER series)::DECIMAL(18, 2) AS change_trend
    FROM {{ledger_months}}
    WINDOW series AS (PARTITION BY warehouse, product_line ORDER BY month_start)
)
SELECT *
FROM changes
QUALIFY change_trend = max(change_trend) OVER (PARTITION BY warehouse, month_start)
