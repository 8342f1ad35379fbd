"""Explicit schemas for every table. Schemas are never inferred from the data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class Field(NamedTuple):
    """A column definition with constraints that Spark types cannot express, enforced at load time."""

    name: str
    type: DataType
    width: int | None = None
    is_key: bool = False


def build_schema(fields: Sequence[Field]) -> StructType:
    """Build a Spark schema from field definitions."""
    return StructType([StructField(field.name, field.type) for field in fields])


# One row per order. Widths are in code points; payment_fee is a rate applied to total, not an amount.
ORDER_FIELDS = (
    Field("order_number", StringType(), 10, is_key=True),
    Field("order_date", DateType()),
    Field("warehouse", StringType(), 10),
    Field("client_type", StringType(), 20),
    Field("product_line", StringType(), 255),
    Field("quantity", IntegerType()),
    Field("unit_price", DecimalType(6, 2)),
    Field("total", DecimalType(6, 2)),
    Field("payment", StringType(), 20),
    Field("payment_fee", DecimalType(6, 2)),
)

# One row per student: 19 factors and the outcome. There is no primary key, so identical rows are distinct students.
STUDENT_FIELDS = (
    Field("hours_studied", IntegerType()),
    Field("attendance", DoubleType()),
    Field("parental_involvement", StringType(), 20),
    Field("access_to_resources", StringType(), 20),
    Field("extracurricular_activities", StringType(), 10),
    Field("sleep_hours", DoubleType()),
    Field("previous_scores", DoubleType()),
    Field("motivation_level", StringType(), 20),
    Field("internet_access", StringType(), 20),
    Field("tutoring_sessions", IntegerType()),
    Field("family_income", StringType(), 20),
    Field("teacher_quality", StringType(), 20),
    Field("school_type", StringType(), 20),
    Field("peer_influence", StringType(), 10),
    Field("physical_activity", IntegerType()),
    Field("learning_disabilities", StringType(), 10),
    Field("parental_education_level", StringType(), 50),
    Field("distance_from_home", StringType(), 20),
    Field("gender", StringType(), 10),
    Field("exam_score", DoubleType()),
)

# One row per received order message. A higher message_id is newer; rows with the same id are duplicates.
MESSAGE_FIELDS = (
    Field("message_id", LongType()),
    Field("sent_at", TimestampType()),
    *ORDER_FIELDS,
)

# One row per line of an input CSV file. A lower line_id arrived earlier; line_no 1 is the header.
LINE_FIELDS = (
    Field("line_id", LongType()),
    Field("file_name", StringType()),
    Field("line_no", IntegerType()),
    Field("raw_line", StringType()),
)

# The columns that the customer analyses read from the orders, lineitem and part tables.
CUSTOMER_ORDER_FIELDS = (
    Field("o_orderkey", LongType()),
    Field("o_custkey", LongType()),
    Field("o_totalprice", DoubleType()),
    Field("o_orderdate", TimestampNTZType()),
)
ITEM_FIELDS = (Field("l_orderkey", LongType()), Field("l_partkey", LongType()))
PART_FIELDS = (Field("p_partkey", LongType()), Field("p_name", StringType()))

TABLE_SCHEMAS = {
    "order_ledger": build_schema(ORDER_FIELDS),
    "order_history": build_schema(ORDER_FIELDS),
    "order_feed": build_schema(MESSAGE_FIELDS),
    "order_csv_lines": build_schema(LINE_FIELDS),
    "exam_records": build_schema(STUDENT_FIELDS),
    "exam_csv_lines": build_schema(LINE_FIELDS),
    "orders": build_schema(CUSTOMER_ORDER_FIELDS),
    "lineitem": build_schema(ITEM_FIELDS),
    "part": build_schema(PART_FIELDS),
}

ORDER_COLUMNS = tuple(field.name for field in ORDER_FIELDS)
STUDENT_COLUMNS = tuple(field.name for field in STUDENT_FIELDS)
LINE_COLUMNS = tuple(field.name for field in LINE_FIELDS)

FACTORS = tuple(name for name in STUDENT_COLUMNS if name != "exam_score")
TEXT_FACTORS = tuple(
    field.name for field in STUDENT_FIELDS if field.type == StringType()
)
NUMERIC_FACTORS = tuple(name for name in FACTORS if name not in TEXT_FACTORS)
