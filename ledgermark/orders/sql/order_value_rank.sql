SELECT order_number, total,
       if(total IS NULL, NULL, dense_rank() OVER (ORDER BY total DESC NULLS LAST)) AS value_rank
FROM order_ledger
