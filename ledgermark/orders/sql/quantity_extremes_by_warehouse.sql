-- DuckDB divides decimals as doubles, so the mean is taken in whole cents.
WITH lines AS (
    SELECT warehouse, product_line, sum(quantity)::BIGINT AS units,
           sum((unit_price * 100)::BIGINT) AS cents, count(unit_price) AS prices
    FROM order_ledger
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY warehouse ORDER BY units DESC NULLS FIRST) AS place FROM lines
)
SELECT warehouse, product_line,
       ((sign(cents) * ((2 * abs(cents) + prices) // nullif(2 * prices, 0)))::BIGINT * 0.01)::DECIMAL(6, 2)
           AS average_price,
       units AS total_quantity_ordered,
       place AS highest_ranking
FROM ranked
QUALIFY place IN (1, max(place) OVER (PARTITION BY warehouse))
ORDER BY warehouse NULLS LAST, place, product_line NULLS LAST
