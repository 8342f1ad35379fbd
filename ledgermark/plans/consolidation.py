"""Consolidate all orders into one table at a fixed path, ``<output>/orders``, whose key is unique for any reader."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgermark.operators.keys import get_latest_per_key
from ledgermark.plans.loading import classify_order_lines
from ledgermark.plans.order_book import (
    KEY,
    VERSION,
    upsert_versions,
    messages_to_versions,
    get_order_table,
    quarantine_null_key_messages,
    to_baseline_versions,
)
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.sources.records import QUARANTINE_COLUMNS
from ledgermark.sources.store import Store


def consolidate_orders(
    history: DataFrame, lines: DataFrame, ledger: DataFrame, output: str | None = None
) -> Store:
    """Create the table if it does not exist. Source precedence is ledger, then delivered files, then history.

    Each order records its ``source``. Invalid and duplicate lines are written to ``line_quarantine``.
    """
    store = Store(ledger.sparkSession, output)
    orders = get_order_table(store)
    if not orders.exists:
        with store.update():
            classified_lines = store.working_copy(classify_order_lines(lines))
            store.replace(
                "line_quarantine",
                classified_lines.filter("NOT is_loaded").select(*QUARANTINE_COLUMNS),
            )
            sources = {
                "history": history,
                "files": classified_lines.filter("is_loaded"),
                "ledger": ledger,
            }
            history_versions, file_versions, ledger_versions = (
                to_baseline_versions(df).withColumns(
                    {"source": lit(name), "precedence": lit(precedence)}
                )
                for precedence, (name, df) in enumerate(sources.items())
            )
            candidates = history_versions.union(file_versions).union(ledger_versions)
            orders.create(candidates, candidates.count(), _deduplicate_by_precedence)
    return store


def apply_feed(feed: DataFrame, output: str) -> DataFrame:
    """Upsert feed messages into the table and return it. The latest message overrides all other sources."""
    store = Store(feed.sparkSession, output)
    versions = messages_to_versions(feed).withColumn("source", lit("feed"))
    with store.update():
        run_in_parallel(
            store.spark,
            lambda: upsert_versions(store, versions),
            lambda: quarantine_null_key_messages(store, feed),
        )
    return get_order_table(store).read().drop(VERSION)


def _deduplicate_by_precedence(claims: DataFrame) -> DataFrame:
    return get_latest_per_key(claims, KEY, "precedence", within=["bucket"]).drop(
        "precedence"
    )
