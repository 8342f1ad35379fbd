"""End-to-end order and student analyses: load a delivery, compute the standard reports and export them as CSV."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermark.orders import reports as order_reports
from ledgermark.orders.revenue import (
    select_payment_counts,
    preaggregate_orders,
    select_series_sums,
)
from ledgermark.plans.loading import (
    ORDERS,
    STUDENTS,
    process_delivery,
    write_orders,
    write_students,
)
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.sources.export import export_csv, read_records
from ledgermark.sources.store import Store
from ledgermark.students import reports as student_reports

ORDER_REPORTS = {report.__name__: report for report in order_reports.STANDARD_REPORTS}
STUDENT_REPORTS = {
    report.__name__: report for report in student_reports.STANDARD_REPORTS
}


def analyse_orders(
    spark: SparkSession, delivery: str, output: str | None = None
) -> Store:
    """Load a delivery into ``orders`` and ``quarantine``, and save each of the ten order reports by name."""
    return process_delivery(spark, delivery, output, _order_analysis)


def analyse_students(
    spark: SparkSession, delivery: str, output: str | None = None
) -> Store:
    """Load a delivery into ``students`` and ``quarantine``, and save each of the four student reports by name."""
    return process_delivery(spark, delivery, output, _student_analysis)


def read_report_records(store: Store, report_names: Iterable[str]) -> DataFrame:
    """Read saved report files as ``report``, ``row_no`` (null for the header) and ``csv_line``."""
    folders = {name: store.folder(name) for name in report_names}
    return read_records(store.spark, folders, one_header=True).withColumnRenamed(
        "export", "report"
    )


def save_order_reports(
    store: Store, orders: DataFrame, names: Iterable[str] = ORDER_REPORTS
) -> None:
    """Save the ten standard reports under the given names, as part of the store's current update."""
    aggregates = store.working_copy(preaggregate_orders(orders))
    series_sums = select_series_sums(aggregates)
    payment_counts = select_payment_counts(aggregates)
    report_dfs = (
        report(
            payment_counts
            if report is order_reports.payment_distribution
            else series_sums
        )
        for report in ORDER_REPORTS.values()
    )
    _save_reports(store, dict(zip(names, report_dfs, strict=True)))


def _order_analysis(store: Store, lines: DataFrame) -> None:
    write_orders(store, lines)
    save_order_reports(store, store.read(ORDERS))


def _student_analysis(store: Store, lines: DataFrame) -> None:
    write_students(store, lines)
    students = store.read(STUDENTS)
    _save_reports(
        store, {name: report(students) for name, report in STUDENT_REPORTS.items()}
    )


def _save_reports(store: Store, reports: Mapping[str, DataFrame]) -> None:
    run_in_parallel(
        store.spark,
        *[
            partial(export_csv, store, *item, one_header=True)
            for item in reports.items()
        ]
    )
