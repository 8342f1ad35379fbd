WITH checked AS (
    SELECT order_number, warehouse,
           order_date NOT BETWEEN '2021-06-01' AND '2021-08-31' AS date_outside_period,
           client_type NOT IN ('Retail', 'Wholesale') AS unknown_client_type,
           payment NOT IN ('Credit card', 'Transfer', 'Cash') AS unknown_payment,
           payment_fee <> CASE payment WHEN 'Credit card' THEN 0.03 WHEN 'Transfer' THEN 0.01 WHEN 'Cash' THEN 0 END
               AS wrong_fee,
           abs(total - quantity::BIGINT * unit_price) > 0.01 * abs(quantity::BIGINT) AS wrong_total
    FROM order_ledger
)
SELECT order_number, rule, warehouse
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (order_number, warehouse)) INTO NAME rule VALUE is_broken)
WHERE is_broken
