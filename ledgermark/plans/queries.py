"""Query entry points that run the batch jobs on the tables in a data directory.

Each writes to the store at ``output``, or to a new shared scratch folder, and returns the stored result.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from ledgermark.functions.columns import ascending, descending
from ledgermark.orders import insights
from ledgermark.plans import (
    analysis,
    consolidation,
    loading,
    order_book,
    order_versions,
    revenue_summary,
    schedule,
)
from ledgermark.schemas import ORDER_FIELDS, STUDENT_FIELDS
from ledgermark.sources.export import export_csv, parse_records, read_records
from ledgermark.sources.scratch import checkpoint
from ledgermark.sources.store import Store
from ledgermark.sources.tables import read_table, get_table_path
from ledgermark.students import groups

# Reports are due at the end of June and July. The final run has no cutoff and processes all remaining messages.
_REPORT_CUT_OFFS = (
    datetime(2021, 7, 1, tzinfo=UTC),
    datetime(2021, 8, 1, tzinfo=UTC),
    None,
)


def run_order_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered order files, save the ten reports as CSV and return all saved records."""
    store = analysis.analyse_orders(
        spark, get_table_path(data_dir, "order_csv_lines"), output
    )
    return analysis.read_report_records(store, analysis.ORDER_REPORTS).drop("row_no")


def run_student_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered student files, save the four reports as CSV and return all saved rows."""
    store = analysis.analyse_students(
        spark, get_table_path(data_dir, "exam_csv_lines"), output
    )
    records = analysis.read_report_records(store, analysis.STUDENT_REPORTS).filter(
        col("row_no").isNotNull()
    )
    records = checkpoint(records)
    reports = [
        parse_records(records.filter(col("report") == name), store[name].schema)
        for name in analysis.STUDENT_REPORTS
    ]
    rows = reduce(
        lambda rows, report: rows.unionByName(report, allowMissingColumns=True), reports
    )
    columns = "hours_studied hours_studied_range attendance sleep_hours tutoring_sessions avg_exam_score exam_rank"
    return rows.select("report", "row_no", *columns.split())


def load_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered order files into a typed table, deduplicated by order number."""
    return loading.load_orders(
        spark, get_table_path(data_dir, "order_csv_lines"), output
    ).read(loading.ORDERS)


def load_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered student files into a typed table."""
    return loading.load_students(
        spark, get_table_path(data_dir, "exam_csv_lines"), output
    ).read(loading.STUDENTS)


def validate_order_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each field in the delivered order files that fails schema validation, with the reason."""
    return loading.validate_columns(
        read_table(spark, data_dir, "order_csv_lines"), ORDER_FIELDS, output
    )


def validate_student_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each field in the delivered student files that fails schema validation, with the reason."""
    return loading.validate_columns(
        read_table(spark, data_dir, "exam_csv_lines"), STUDENT_FIELDS, output
    )


def export_orders_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as CSV files sorted by warehouse and descending total, and return all saved records."""
    ledger = read_table(spark, data_dir, "order_ledger")
    sorted_ledger = ledger.orderBy(
        ascending("warehouse") + descending("total") + ascending("order_number")
    )
    store = Store(spark, output)
    with store.update():
        export_csv(store, "order_ledger", sorted_ledger)
    records = read_records(
        spark, {"order_ledger": store.folder("order_ledger")}
    ).filter(col("row_no").isNotNull())
    return parse_records(records, ledger.select("order_number").schema).select(
        "order_number", "row_no", "csv_line"
    )


def merge_order_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected orders into a stored copy of the ledger."""
    ledger, feed = (
        read_table(spark, data_dir, name) for name in ("order_ledger", "order_feed")
    )
    return order_book.merge_feed(ledger, feed, output)


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a stored monthly summary of the ledger with the feed's late-arriving orders and corrections."""
    ledger, feed = (
        read_table(spark, data_dir, name) for name in ("order_ledger", "order_feed")
    )
    return revenue_summary.refresh_monthly_revenue(ledger, feed, output)


def scheduled_order_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the June, July and final scheduled reports, and return the records saved by each run."""
    ledger, feed = (
        read_table(spark, data_dir, name) for name in ("order_ledger", "order_feed")
    )
    report_name = substring_index("report", ".", 1).alias("report")
    run_results = []
    for run_no, cut_off in enumerate(_REPORT_CUT_OFFS, 1):
        store = schedule.refresh_reports(ledger, feed, cut_off, output)
        records = analysis.read_report_records(store, schedule.REPORT_PATHS)
        output = store.path
        run_results.append(
            checkpoint(
                records.select(lit(run_no).alias("run_no"), report_name, "csv_line")
            )
        )
    return reduce(DataFrame.union, run_results)


def publish_order_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the history, delivered files and ledger into one table with a unique key, then upsert the feed."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("order_history", "order_csv_lines", "order_ledger")
    )
    store = consolidation.consolidate_orders(*sources, output)
    return consolidation.apply_feed(
        read_table(spark, data_dir, "order_feed"), store.path
    )


def order_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each order's version history (SCD Type 2), built from the ledger and feed, with validity intervals."""
    ledger, feed = (
        read_table(spark, data_dir, name) for name in ("order_ledger", "order_feed")
    )
    return order_versions.update_versions(ledger, feed, output)


def revenue_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the dashboard table of orders, units and net revenue with all subtotals."""
    return _publish(
        "revenue_cube",
        insights.revenue_cube(read_table(spark, data_dir, "order_ledger")),
        output,
    )


def score_group_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the dashboard table of mean exam scores with all subtotals."""
    return _publish(
        "score_group_cube",
        groups.score_group_cube(read_table(spark, data_dir, "exam_records")),
        output,
    )


def _publish(name: str, rows: DataFrame, output: str | None) -> DataFrame:
    store = Store(rows.sparkSession, output)
    with store.update():
        store.replace(name, rows)
    return store.read(name)
