"""Scheduled reporting: each run ingests new messages and overwrites the ten reports at their fixed paths."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermark.plans.analysis import save_order_reports
from ledgermark.plans.loading import ORDERS
from ledgermark.plans.order_book import write_merged_orders
from ledgermark.sources.store import Store

# Paths of the standard order reports, relative to the output folder and in report order.
REPORT_PATHS = (
    "question_01_wholesale_net_revenue.csv",
    "question_02_warehouse_net_revenue.csv",
    "question_03_top_product_lines.csv",
    "question_04_lowest_product_lines.csv",
    "question_05_overall_product_revenue.csv",
    "question_06_warehouse_order_quantity.csv",
    "question_07_overall_order_quantity.csv",
    "question_08_client_distribution.csv",
    "question_09_payment_analysis.csv",
    "question_10_sales_trend_analysis.csv",
)


def refresh_reports(
    ledger: DataFrame,
    feed: DataFrame,
    cutoff: datetime | None,
    output: str | None = None,
) -> Store:
    """Merge messages sent between the stored watermark and ``cutoff`` into the orders table, and rebuild the reports.

    A run without a cutoff processes the whole feed, so it also picks up late-arriving messages and those with
    no timestamp. Runs are idempotent.
    """
    store = Store(ledger.sparkSession, output)
    watermark = store.mark and datetime.fromisoformat(store.mark)
    if cutoff:
        cutoff = cutoff.astimezone(UTC)
        sent_at = col("sent_at")
        feed = (feed.filter(sent_at >= watermark) if watermark else feed).filter(
            sent_at < cutoff
        )
        watermark = max(watermark or cutoff, cutoff)
    with store.update(watermark and watermark.isoformat()):
        write_merged_orders(store, ledger, feed)
        save_order_reports(store, store.read(ORDERS), REPORT_PATHS)
    return store
