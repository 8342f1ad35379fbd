WITH counts AS (
    SELECT column_name, label, count(*) AS order_count
    FROM (UNPIVOT order_ledger ON warehouse, client_type, product_line, payment INTO NAME column_name VALUE label)
    GROUP BY ALL
)
SELECT *, first(label) OVER spellings AS usual_label, first(order_count) OVER spellings AS usual_order_count
FROM counts
WINDOW spellings AS (
    PARTITION BY column_name, lower(nfc_normalize(trim(label, ' '))) ORDER BY order_count DESC, label
)
QUALIFY label <> usual_label
