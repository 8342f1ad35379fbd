"""Revenue summary tables, maintained incrementally as orders are inserted and updated."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.money import MONEY_TYPE, money_sum
from ledgermark.orders.revenue import SERIES_KEYS, with_month_start
from ledgermark.plans.order_book import (
    KEY,
    messages_to_versions,
    find_newer_versions,
    get_order_table,
    to_baseline_versions,
)
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.sources.keyed import KeyedTable
from ledgermark.sources.store import STATE_PREFIX, Store

# Order columns that no summary groups by or aggregates.
_UNUSED_COLUMNS = ("quantity", "unit_price", "payment")


class RevenueSummary:
    """Order count and net revenue grouped by ``keys``, over the orders that ``preprocess`` filters and enriches.

    Only sums and counts are stored, along with each order's contribution, so a superseded order version can be
    retracted. Counts of non-null totals and fees distinguish a revenue that has become null from one that has
    become zero. ``warehouse`` must be one of the keys.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        preprocess: Callable[[DataFrame], DataFrame] = lambda orders: orders,
    ):
        self._orders = get_order_table(store, f"{STATE_PREFIX}summarised_orders")
        self._sums = KeyedTable(store, name, keys, locality="warehouse", null_keys=True)
        self._store = store
        self._keys = keys
        self._prepare = preprocess

    @property
    def exists(self) -> bool:
        """Whether the summary table has been created."""
        return self._sums.exists

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the summary from the baseline orders, which precede all messages."""
        run_in_parallel(
            ledger.sparkSession,
            lambda: self._orders.create(
                to_baseline_versions(ledger).drop(*_UNUSED_COLUMNS), ledger.count()
            ),
            lambda: self._add(ledger.withColumn("sign", lit(1))),
        )

    def apply(self, messages: DataFrame) -> DataFrame:
        """Apply order messages to the aggregates and return the keys of the affected groups."""
        new_versions, old_versions = find_newer_versions(
            self._store,
            self._orders,
            messages_to_versions(messages).drop(*_UNUSED_COLUMNS),
        )
        signed_orders = new_versions.withColumn("sign", lit(1)).unionByName(
            old_versions.withColumn("sign", lit(-1))
        )
        affected_keys, _ = run_in_parallel(
            messages.sparkSession,
            lambda: self._add(signed_orders),
            lambda: self._orders.replace_keys(
                new_versions.select(KEY), new_versions, old_versions
            ),
        )
        return affected_keys

    def read(self, warehouses: DataFrame | None = None) -> DataFrame:
        """Return the groups that have orders, optionally restricted to ``warehouses``."""
        sums = (
            self._sums.read() if warehouses is None else self._sums.lookup(warehouses)
        )
        has_revenue = (col("total_count") > 0) & (col("payment_fee_count") > 0)
        revenue = when(has_revenue, col("total_sum") - col("payment_fee_sum")).cast(
            MONEY_TYPE
        )
        return sums.select(*self._keys, "order_count", revenue.alias("net_revenue"))

    def _add(self, signed_orders: DataFrame) -> DataFrame:
        sign = col("sign")
        aggregations = {"order_count": F.sum(sign)}
        for name in ("total", "payment_fee"):
            amount = col(name)
            signed_amount = when(sign > 0, amount).otherwise(-amount)
            aggregations[f"{name}_sum"] = coalesce(
                money_sum(signed_amount), lit(0)
            ).cast(MONEY_TYPE)
            aggregations[f"{name}_count"] = F.sum(
                when(amount.isNotNull(), sign).otherwise(0)
            )
        deltas = (
            self._prepare(signed_orders)
            .groupBy(*self._keys)
            .agg(*alias_columns(**aggregations))
        )
        return self._sums.add(deltas, "order_count")


def refresh_monthly_revenue(
    ledger: DataFrame, feed: DataFrame, output: str | None = None
) -> DataFrame:
    """Incrementally update a ledger's stored monthly revenue summary from a feed and return it.

    Only the first run reads the ledger. Every run then rewrites only the buckets that its feed affects.
    """
    store = Store(ledger.sparkSession, output)
    summary = RevenueSummary(
        store, "monthly_revenue", [*SERIES_KEYS, "month_start"], with_month_start
    )
    if not summary.exists:
        with store.update():
            summary.start_from(ledger)
    with store.update():
        summary.apply(feed)
    return summary.read()
