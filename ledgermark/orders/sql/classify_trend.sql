WITH series AS (
    SELECT warehouse, product_line, list(net_revenue ORDER BY month_start) AS revenues
    FROM {{ledger_months}}
    WHERE net_revenue IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, [revenues[i + 1] - revenues[i] FOR i IN range(1, len(revenues))] AS changes FROM series
)
SELECT warehouse, product_line, len(revenues) AS months,
       CASE WHEN len(changes) = 0 THEN 'single'
            WHEN list_min(changes) > 0 THEN 'rising'
            WHEN list_max(changes) < 0 THEN 'falling'
            WHEN changes[-1] > 0 AND list_min(changes) < 0 THEN 'rebound'
            WHEN changes[-1] < 0 AND list_max(changes) > 0 THEN 'fading'
            ELSE 'mixed' END AS pattern,
       revenues[-1] = list_max(revenues) AS ends_at_peak,
       (list_max(revenues) - list_min(revenues))::DOUBLE / nullif(list_avg(revenues), 0) AS spread
FROM steps
