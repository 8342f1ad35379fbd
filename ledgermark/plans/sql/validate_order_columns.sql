WITH lines AS (FROM order_csv_lines),
layout AS (
    SELECT MAP {
        'order_number': '10', 'order_date': 'date', 'warehouse': '10', 'client_type': '20', 'product_line': '255',
        'quantity': 'int', 'unit_price': 'decimal', 'total': 'decimal', 'payment': '20', 'payment_fee': 'decimal'
    } AS kinds
)
FROM {{line_faults}}
