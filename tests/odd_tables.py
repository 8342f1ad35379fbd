"""Edge-case test tables, sampled from low-cardinality value sets to produce many ties and duplicates.

All rows are synthetic, including the deliberately corrupted CSV lines.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta

from ledgermark.schemas import ORDER_FIELDS, STUDENT_FIELDS, TEXT_FACTORS

INT_MAX = 2**31 - 1
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

WAREHOUSES = ["North"] * 6 + [
    "north",
    "North ",
    "\u00c5s",
    "A\u030as",
    "\uff5e",
    "\U0001f3cd",
    "",
    "NULL",
    None,
]
LINES = [
    "Brakes",
    "Brakes",
    "Chains",
    "Lights",
    "Seats, grips",
    'Wheels 17"',
    "two\nlines\r",
    "",
    "NULL",
    None,
]
AMOUNTS = [
    "0.00",
    "0.01",
    "1.00",
    "1.01",
    "10.00",
    "10.00",
    "-10.00",
    "33.35",
    "9999.99",
    "-9999.99",
    None,
]

CELL_SAMPLES = {
    "date": (
        [
            "2021-06-30",
            "2021-07-01",
            " 2020-02-29 ",
            "2021-08-31",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "",
        ],
        [
            "2021-02-29",
            "2021-7-4",
            "2021",
            "0000-01-01",
            "14/07/2021",
            "2021-08-02 10:15:00",
            " ",
            "\t2021-06-01",
        ],
    ),
    "int": (
        [
            "0",
            "3",
            "12",
            "20",
            " 4 ",
            "+007",
            "-1",
            "2147483647",
            "-2147483648",
            "0" * 50 + "1",
            "",
        ],
        [
            "2147483648",
            "-2147483649",
            "9" * 60,
            "3.0",
            "1e3",
            "１２",
            "NULL",
            "- 1",
            "+",
            " ",
            "5\r",
        ],
    ),
    "decimal(6,2)": (
        [
            "1",
            "10.00",
            "0.005",
            "-0.005",
            "-0.001",
            "9999.994",
            " +2.50",
            "0" * 45 + "7.5",
            "1." + "4" * 50,
            "",
        ],
        [
            "9999.995",
            "-9999.995",
            "10000",
            "9" * 60,
            ".5",
            "5.",
            "1,5",
            "1e2",
            "NaN",
            "$3",
            " ",
        ],
    ),
    "double": (
        ["55", "61.5", "70", "70", " 88.25 ", "+7", "-0.5", "0.0001", "12345678.5", ""],
        ["NaN", "Infinity", "1e2", "9" * 400, ".5", "7.", "7d", "0x1p3", " "],
    ),
}


def generate_tables(seed=7):
    """Generate the rows for all tables, keyed by table name."""
    rng = random.Random(seed)
    summer_dates = [date(2021, month, day) for month in (6, 7, 8) for day in (1, 30)]
    ledger_dates = summer_dates + [
        date(2021, 5, 31),
        date(2021, 9, 1),
        date(2020, 6, 15),
        date(1969, 12, 31),
        None,
    ]
    history_dates = [
        date(2018, 2, 27) + timedelta(days=step * 9 + step % 2) for step in range(117)
    ] + [None] * 5
    ledger = _orders(rng, "L", 400, ledger_dates)
    return {
        "order_ledger": ledger,
        "order_history": _orders(rng, "H", 1200, history_dates),
        "order_feed": _generate_messages(rng, ledger, ledger_dates),
        "order_csv_lines": _generate_lines(rng, ORDER_FIELDS, 700),
        "exam_records": _generate_students(rng, 500),
        "exam_csv_lines": _generate_lines(rng, STUDENT_FIELDS, 500),
        "orders": [_generate_customer_order(rng, key) for key in range(200)],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(220),
                "l_partkey": rng.choice([*range(14), None]),
            }
            for _ in range(300)
        ],
        "part": [
            {"p_partkey": key, "p_name": name}
            for key, name in enumerate(WAREHOUSES[4:])
        ],
    }


def _generate_customer_order(rng, order_key):
    midnight = datetime(1969, 11, 1) + timedelta(
        days=rng.choice([0, 30, 61, 92, 365, 426])
    )
    return {
        "o_orderkey": order_key,
        "o_custkey": rng.choice([*range(-2, 50), *[7] * 25, None]),
        "o_totalprice": rng.choice(
            [10.0, 10.0, -10.0, 0.004, 0.125, 19.99] * 3
            + [1e15, 1e16, *NON_FINITE_VALUES]
        ),
        "o_orderdate": rng.choice(
            [midnight, midnight - timedelta(microseconds=1)] * 8 + [None]
        ),
    }


def _order(rng, order_number, dates):
    return {
        "order_number": order_number,
        "order_date": rng.choice(dates),
        "warehouse": rng.choice(WAREHOUSES),
        "client_type": rng.choice(
            ["Wholesale", "Wholesale", "Wholesale", "Retail", "wholesale", None]
        ),
        "product_line": rng.choice(LINES),
        "quantity": rng.choice(
            [1, 1, 2, 3, 5, 0, -1, None] * 5 + [INT_MAX, -INT_MAX - 1]
        ),
        "unit_price": rng.choice(AMOUNTS),
        "total": rng.choice(AMOUNTS),
        "payment": rng.choice(["Credit card", "Transfer", "Cash", "cash", None]),
        "payment_fee": rng.choice(
            ["0.03", "0.01", "0.00", "0.00", "-0.50", None, None]
        ),
    }


def _orders(rng, prefix, count, dates):
    overrides = [
        {"order_number": ""},
        {"order_number": 'a "b",\nc'},
        {
            "warehouse": "NoFees",
            "product_line": "Unpriced",
            "payment": "Barter",
            "payment_fee": None,
        },
        {
            "warehouse": "NoFees",
            "product_line": "Uncounted",
            "payment_fee": None,
            "quantity": None,
        },
        {"warehouse": "Undated", "order_date": None, "total": None},
    ]
    orders = [_order(rng, f"{prefix}{i}", dates) for i in range(count)]
    return [order | override for order, override in zip(orders, overrides)] + orders[
        len(overrides) :
    ]


def _generate_messages(rng, ledger, dates):
    order_numbers = (
        [order["order_number"] for order in ledger[:80]]
        + [f"N{n}" for n in range(80)]
        + ["l1", "L1 "]
    )
    order_numbers += ["HOT"] * 60 + [None] * 10
    start = datetime(2021, 6, 27, 23, 59, 59, 999_999, tzinfo=UTC)
    messages = []
    for message_id in range(-5, 400):
        sent_at = start + timedelta(
            hours=36 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )
        metadata = {
            "message_id": message_id,
            "sent_at": rng.choice([sent_at] * 15 + [None]),
        }
        messages.append(metadata | _order(rng, rng.choice(order_numbers), dates))
    messages.append(
        {"message_id": 2**62, "sent_at": datetime(1969, 12, 31, 23, 30, tzinfo=UTC)}
        | ledger[100]
    )
    messages += rng.choices(messages, k=100)
    rng.shuffle(messages)
    return messages


def _generate_students(rng, count):
    students = []
    for _ in range(count):
        student = {
            name: rng.choice(["Low", "Low", "Medium", "High", "low", "", None])
            for name in TEXT_FACTORS
        }
        student |= {
            "extracurricular_activities": rng.choice(
                ["Yes", "Yes", "No", "No", "yes", " No", None]
            ),
            "hours_studied": rng.choice(
                [-1, 0, 1, 5, 6, 10, 11, 15, 16, 30, None] * 4 + [INT_MAX]
            ),
            "attendance": rng.choice(
                [-0.5, -0.0, 0.0, 0.85, 79.9, 80.0, 100.0, 100.1] * 3
                + NON_FINITE_VALUES
            ),
            "sleep_hours": rng.choice(
                [0.0, 6.5, 7.0, 24.0, 24.5] * 4 + NON_FINITE_VALUES
            ),
            "previous_scores": rng.choice(
                [-0.1, 54.9, 55.0, 59.5, 70.0] * 6 + [1e20] + NON_FINITE_VALUES
            ),
            "tutoring_sessions": rng.choice(
                [0, 0, 0, 1, 2, 5, -1, None] * 4 + [INT_MAX]
            ),
            "physical_activity": rng.choice([0, 1, 2, 3, 7, None]),
            "exam_score": rng.choice(
                [rng.randrange(80, 180) / 2] * 20 + [0.0, -0.0, -3.0, 1.005, 66.6666665]
            ),
        }
        students.append(student)
    for student, score in zip(students, NON_FINITE_VALUES * 3):
        student |= {
            "exam_score": score,
            "hours_studied": rng.choice([None, 30]),
            "tutoring_sessions": 9,
        }
    return students + rng.choices(students, k=40)


def _generate_cell(rng, field):
    if field.is_key:
        valid_values = [f"K{rng.randrange(300)}"] * 8 + ["HOT", "HOT", "k1", " K1"]
        invalid_values = ["", "K" * 11]
    elif field.width:
        valid_values = [
            "Yes",
            "Yes",
            "Wholesale",
            "a,b",
            '17"',
            '""',
            " x ",
            "NULL",
            "",
            "a\rb",
            "\U0001f3cd" * field.width,
        ]
        valid_values = valid_values * 5 + ["#\x00+%22", '\uffff,"', '"' * field.width]
        invalid_values = [
            "x" * (field.width + 1),
            "x" * field.width + " ",
            'long "text", ' * 2000,
        ]
    else:
        valid_values, invalid_values = CELL_SAMPLES[field.type.simpleString()]
    text = rng.choice(invalid_values if rng.random() < 0.03 else valid_values)
    must_quote = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.1
        else text
    )


def _generate_lines(rng, fields, count):
    corruptions = [
        lambda line: line[: len(line) // 2],
        lambda line: line + ",",
        lambda line: line.replace(",", ";"),
        lambda line: '"' + line,
        lambda line: 'x"' + line,
        lambda line: line + '"',
        lambda line: line + "\r",
        lambda line: ",".join(field.name for field in fields),
        lambda line: "," * (len(fields) - 1),
        lambda line: " ",
        lambda line: "",
    ]
    raw_lines = [
        ",".join(_generate_cell(rng, field) for field in fields) for _ in range(count)
    ]
    raw_lines = [
        rng.choice(corruptions)(raw_line) if rng.random() < 0.1 else raw_line
        for raw_line in raw_lines + raw_lines[:60]
    ]
    file_names = ["a.csv", "A.csv", "b/ü.csv"]
    rows = [
        {
            "line_id": i - 3,
            "file_name": file_names[i % len(file_names)],
            "line_no": i // len(file_names) + 1,
            "raw_line": raw_line + rng.choice(["", "\r"]),
        }
        for i, raw_line in enumerate(raw_lines)
    ]
    rng.shuffle(rows)
    return rows
