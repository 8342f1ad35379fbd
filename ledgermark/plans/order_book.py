"""Maintain the current version of each order by upserting feed messages.

The message with the highest id replaces the whole order. Upserts are therefore idempotent, and the result
does not depend on how messages are batched or ordered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, left, length, lit

from ledgermark.operators.keys import get_latest_per_key
from ledgermark.operators.ranking import rank_in_group
from ledgermark.plans.loading import ORDERS, QUARANTINE
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.schemas import ORDER_COLUMNS
from ledgermark.sources.keyed import KeyedTable, sequential_id_block
from ledgermark.sources.store import Store

KEY, VERSION = "order_number", "last_message_id"


def get_order_table(store: Store, name: str = ORDERS, *extra_keys: str) -> KeyedTable:
    """Return a table keyed by order number. Numbers that differ only in their last two characters share a bucket."""
    return KeyedTable(
        store, name, [KEY, *extra_keys], locality=left(KEY, length(KEY) - 2)
    )


def messages_to_versions(messages: DataFrame) -> DataFrame:
    """Convert messages to order versions, with the message id in ``last_message_id``."""
    return messages.select(*ORDER_COLUMNS, col("message_id").alias(VERSION))


def to_baseline_versions(orders: DataFrame) -> DataFrame:
    """Convert orders to versions with a null message id, so that any message supersedes them."""
    return orders.select(*ORDER_COLUMNS, lit(None).cast("bigint").alias(VERSION))


def find_newer_versions(
    store: Store, orders: KeyedTable, versions: DataFrame, columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return each order's latest version if it is newer than the stored one, and the stored rows being replaced.

    If given, ``columns`` limits the columns of the replaced rows and must include the order number and message id.
    """
    latest_versions = get_latest_per_key(versions, KEY, VERSION)
    if not orders.exists:
        return store.working_copy(latest_versions), latest_versions.limit(0)
    stored_rows = orders.lookup(versions.select(KEY).dropna(), columns)
    stored_versions = stored_rows.select(
        col(KEY).alias("stored_key"), col(VERSION).alias("stored_version")
    )
    is_stale = (col(KEY) == col("stored_key")) & (col(VERSION) <= col("stored_version"))
    newer_versions = store.working_copy(
        latest_versions.join(stored_versions, is_stale, "left_anti")
    )
    return newer_versions, stored_rows.join(newer_versions, KEY, "left_semi")


def upsert_versions(store: Store, versions: DataFrame) -> None:
    """Upsert versions into the orders table if they are newer than the stored ones."""
    orders = get_order_table(store)
    newer_versions, replaced_rows = find_newer_versions(
        store, orders, versions, [KEY, VERSION]
    )
    orders.replace_keys(newer_versions.select(KEY), newer_versions, replaced_rows)


def quarantine_null_key_messages(store: Store, messages: DataFrame) -> None:
    """Quarantine messages with a null order number, deduplicating redeliveries."""
    null_key_messages = (
        messages.filter(col(KEY).isNull())
        .distinct()
        .withColumn("reason", lit("missing_key"))
    )
    KeyedTable(
        store, QUARANTINE, ["message_id"], sequential_id_block("message_id")
    ).upsert(null_key_messages)


def write_merged_orders(store: Store, ledger: DataFrame, feed: DataFrame) -> None:
    """Merge the feed as part of the store's current update. The ledger is read only on the initial load."""
    orders = get_order_table(store)

    def upsert() -> None:
        if orders.exists:
            upsert_versions(store, messages_to_versions(feed))
        else:
            # Any message supersedes a ledger row, so the initial load is written with the feed already applied.
            latest_versions = get_latest_per_key(
                messages_to_versions(feed), KEY, VERSION
            ).withColumn("is_message", lit(True))
            candidates = (
                to_baseline_versions(ledger)
                .withColumn("is_message", lit(False))
                .union(latest_versions)
            )
            orders.create(
                candidates,
                ledger.select(KEY).union(feed.select(KEY)).count(),
                _prefer_feed_over_ledger,
            )

    run_in_parallel(
        store.spark, upsert, lambda: quarantine_null_key_messages(store, feed)
    )


def merge_feed(
    ledger: DataFrame, feed: DataFrame, output: str | None = None
) -> DataFrame:
    """Upsert a feed into the orders table, which is initialized from the ledger, and return the table."""
    store = Store(ledger.sparkSession, output)
    with store.update():
        write_merged_orders(store, ledger, feed)
    return store.read(ORDERS)


def _prefer_feed_over_ledger(rivals: DataFrame) -> DataFrame:
    """Keep the feed message for each order number if there is one, otherwise all of its ledger rows."""
    rank = rank_in_group(["bucket", KEY], [desc("is_message")])
    return rivals.withColumn("rank", rank).filter("rank = 1").drop("rank", "is_message")
