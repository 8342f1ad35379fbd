WITH sold AS (
    SELECT product_line, date_trunc('month', order_date) AS month_start, quantity
    FROM order_history
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL
), calendar AS (
    SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months FROM sold
), padded AS (
    SELECT * FROM sold
    UNION ALL
    SELECT product_line, unnest((SELECT months FROM calendar)), 0 FROM (SELECT DISTINCT product_line FROM sold)
), monthly AS (
    SELECT product_line, month_start, sum(quantity) AS units,
           avg(sum(quantity)) OVER (PARTITION BY product_line) AS usual_units
    FROM padded
    GROUP BY product_line, month_start
)
SELECT product_line, month(month_start)::INTEGER AS month_number, count(*) AS years, avg(units) AS avg_units,
       avg(units) / nullif(any_value(usual_units), 0) AS seasonal_index
FROM monthly
GROUP BY product_line, month_number
