WITH purchases AS (
    SELECT o_custkey, p_name, count(*) OVER (PARTITION BY p_name) AS buyers
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND p_name IS NOT NULL
    GROUP BY o_custkey, p_name
)
SELECT a.p_name AS product_a, b.p_name AS product_b, count(*) AS customers_both,
       a.buyers AS customers_a, b.buyers AS customers_b,
       customers_both * (SELECT count(DISTINCT o_custkey) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases AS a
JOIN purchases AS b ON a.o_custkey = b.o_custkey AND a.p_name < b.p_name
GROUP BY a.p_name, b.p_name, a.buyers, b.buyers
