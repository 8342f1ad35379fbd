-- DuckDB divides decimals as doubles, so the effects are taken in whole cents.
WITH years AS (
    SELECT warehouse, product_line, year(order_date)::INTEGER AS order_year,
           sum(quantity)::BIGINT AS units, sum(total)::DECIMAL(18, 2) AS gross_revenue
    FROM order_history
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
    HAVING units > 0
), paired AS (
    SELECT this.*, (this.gross_revenue - earlier.gross_revenue)::DECIMAL(18, 2) AS revenue_change,
           (this.units - earlier.units) * (earlier.gross_revenue * 100)::HUGEINT AS cents, earlier.units AS base
    FROM years this
    JOIN years earlier
      ON earlier.warehouse IS NOT DISTINCT FROM this.warehouse
     AND earlier.product_line IS NOT DISTINCT FROM this.product_line
     AND earlier.order_year + 1 = this.order_year
)
SELECT * EXCLUDE (cents, base),
       ((sign(cents) * ((2 * abs(cents) + base) // (2 * base)))::BIGINT * 0.01)::DECIMAL(18, 2) AS volume_effect,
       (revenue_change - volume_effect)::DECIMAL(18, 2) AS price_effect
FROM paired
