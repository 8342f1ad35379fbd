"""Load delivered CSV files into typed tables and quarantine rejected lines.

A delivery is a folder of CSV files with headers, or a Parquet table of their lines. The outputs always
reflect the whole delivery; for incremental loading, see ``streaming.loading``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from ledgermark.operators.keys import flag_first_occurrence
from ledgermark.schemas import (
    ORDER_COLUMNS,
    ORDER_FIELDS,
    STUDENT_COLUMNS,
    STUDENT_FIELDS,
    Field,
)
from ledgermark.sources.lines import delivered_lines, compute_delivery_fingerprint
from ledgermark.sources.records import (
    QUARANTINE_COLUMNS,
    with_validation_errors,
    extract_first_field,
    is_skipped,
    is_valid,
    parse_and_validate,
)
from ledgermark.sources.store import Store

ORDERS = "orders"
STUDENTS = "students"
QUARANTINE = "quarantine"

# Quarantine reason for an otherwise valid line with a duplicate order number.
DUPLICATE_KEY_REASON = "order_number: repeated"


def process_delivery(
    spark: SparkSession,
    delivery: str,
    output: str | None,
    job: Callable[[Store, DataFrame], None],
) -> Store:
    """Run ``job`` on a delivery's lines, unless the store already holds its outputs for the same files."""
    store = Store(spark, output)
    idempotency_key = f"{job.__name__}: {compute_delivery_fingerprint(spark, delivery)}"
    if store.mark != idempotency_key:
        with delivered_lines(spark, delivery) as lines, store.update(idempotency_key):
            job(store, lines)
    return store


def load_orders(spark: SparkSession, delivery: str, output: str | None = None) -> Store:
    """Load a delivery into ``orders`` and ``quarantine``, keeping the first valid record per order number."""
    return process_delivery(spark, delivery, output, write_orders)


def load_students(
    spark: SparkSession, delivery: str, output: str | None = None
) -> Store:
    """Load a delivery into ``students`` (including ``line_id``) and ``quarantine``, without deduplicating."""
    return process_delivery(spark, delivery, output, write_students)


def write_orders(store: Store, lines: DataFrame) -> None:
    """Write order lines to the typed and quarantine tables. Lines are scanned twice, first to find duplicate keys."""
    _write(store, classify_order_lines(lines), ORDERS, ORDER_COLUMNS)


def write_students(store: Store, lines: DataFrame) -> None:
    """Write student lines to the typed and quarantine tables in a single scan."""
    flagged_lines = lines.filter(~is_skipped()).withColumn(
        "is_loaded", is_valid(STUDENT_FIELDS)
    )
    _write(
        store,
        parse_and_validate(flagged_lines, STUDENT_FIELDS),
        STUDENTS,
        ["line_id", *STUDENT_COLUMNS],
    )


def classify_order_lines(lines: DataFrame) -> DataFrame:
    """Classify non-skipped lines as parsed records (``is_loaded``) or as invalid or duplicate, with a reason."""
    keyed_lines = lines.filter(~is_skipped()).withColumn("_key", extract_first_field())
    flagged_lines = flag_first_occurrence(
        keyed_lines, "_key", "line_id", is_valid(ORDER_FIELDS)
    )
    parsed_lines = parse_and_validate(
        flagged_lines.select(*lines.columns, col("is_first").alias("is_loaded")),
        ORDER_FIELDS,
    )
    return parsed_lines.withColumn(
        "reason",
        when(col("reason") == "", DUPLICATE_KEY_REASON).otherwise(col("reason")),
    )


def validate_columns(
    lines: DataFrame, fields: Sequence[Field], output: str | None = None
) -> DataFrame:
    """Quarantine lines that fail schema validation and return one row per error for the sender to fix."""
    store = Store(lines.sparkSession, output)
    invalid_lines = with_validation_errors(
        lines.filter(~is_skipped() & ~is_valid(fields)), fields
    )
    with store.update():
        store.replace(QUARANTINE, invalid_lines.select(*QUARANTINE_COLUMNS))
    return store.read(QUARANTINE).select(
        "line_id", "file_name", "line_no", inline("faults")
    )


def _write(
    store: Store, classified_lines: DataFrame, table: str, columns: Sequence[str]
) -> None:
    """Write the typed and quarantine tables in one pass. The typed table's files also record each row's source line."""
    is_loaded = col("is_loaded")
    routed_lines = classified_lines.withColumns(
        {
            "raw_line": when(~is_loaded, col("raw_line")),
            "table": when(is_loaded, table).otherwise(QUARANTINE),
        }
    )
    store.replace_all(
        routed_lines.drop("is_loaded"),
        "table",
        {table: columns, QUARANTINE: QUARANTINE_COLUMNS},
    )
