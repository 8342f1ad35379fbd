SELECT product_line, client_type, count(*) AS order_count,
       CASE WHEN count(DISTINCT unit_price) < 2 THEN NULL
            WHEN count(DISTINCT quantity) < 2 THEN 0
            ELSE regr_slope(ln(quantity), ln(unit_price)) END AS elasticity,
       avg(ln(quantity)) - elasticity * avg(ln(unit_price)) AS intercept
FROM order_ledger
WHERE quantity > 0 AND unit_price > 0
GROUP BY product_line, client_type
