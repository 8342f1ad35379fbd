WITH methods AS (
    SELECT payment, count(*) AS order_count, sum(payment_fee)::DECIMAL(18, 2) AS stored_fees,
           round(sum(total * payment_fee), 2)::DECIMAL(18, 2) AS charged_fees
    FROM order_ledger
    GROUP BY ALL
)
SELECT payment, order_count,
       stored_fees, stored_fees::DOUBLE / nullif(sum(stored_fees) OVER (), 0)::DOUBLE AS stored_share,
       charged_fees, charged_fees::DOUBLE / nullif(sum(charged_fees) OVER (), 0)::DOUBLE AS charged_share
FROM methods
