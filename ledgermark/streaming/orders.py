"""Results over the latest version of each order, updated incrementally from the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermark.operators.keys import get_latest_per_key
from ledgermark.operators.ranking import top_n_per_group
from ledgermark.orders.revenue import client_orders
from ledgermark.plans.order_book import (
    KEY,
    VERSION,
    messages_to_versions,
    get_order_table,
    quarantine_null_key_messages,
)
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.plans.revenue_summary import RevenueSummary
from ledgermark.sources.keyed import KeyedTable
from ledgermark.sources.store import Store
from ledgermark.streaming.deliveries import MessageDeduplicator
from ledgermark.streaming.runner import StreamJob


class CurrentOrders(StreamJob):
    """Maintain the latest version of each order and its distinct message count."""

    def __init__(self, store: Store):
        super().__init__(store)
        self._orders = get_order_table(store)
        self._log = MessageDeduplicator(store)

    def apply(self, batch_df: DataFrame) -> None:
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self._upsert(batch_df),
            lambda: quarantine_null_key_messages(self.store, batch_df),
        )

    def result(self) -> DataFrame:
        return self._orders.read()

    def _upsert(self, batch_df: DataFrame) -> None:
        keyed_df = batch_df.filter(col(KEY).isNotNull())
        versions_df = messages_to_versions(keyed_df)
        counts_df = self._log.admit(keyed_df.select("message_id", KEY)).select(
            KEY, lit(1).alias("versions")
        )
        if self._orders.exists:
            existing_df = self._orders.lookup(keyed_df.select(KEY))
            versions_df = versions_df.unionByName(existing_df.drop("versions"))
            counts_df = counts_df.unionByName(existing_df.select(KEY, "versions"))
        totals_df = counts_df.groupBy(KEY).agg(F.sum("versions").alias("versions"))
        self._orders.upsert(
            get_latest_per_key(versions_df, KEY, VERSION).join(totals_df, KEY)
        )


class WholesaleRevenue(StreamJob):
    """Maintain wholesale revenue by product line, month label and warehouse.

    A corrected order is retracted from its previous group.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        group_keys = ["product_line", "month", "warehouse"]
        self._summary = RevenueSummary(
            store, "wholesale_monthly_revenue", group_keys, client_orders
        )

    def apply(self, batch_df: DataFrame) -> None:
        self._summary.apply(batch_df)

    def result(self) -> DataFrame:
        return self._summary.read()


class TopLines(StreamJob):
    """Maintain each warehouse's top ``n`` product lines by net revenue across the ledger and the feed.

    Only warehouses affected by a batch are re-ranked.
    """

    def __init__(self, store: Store, ledger: DataFrame, n: int = 3):
        super().__init__(store)
        self._ledger, self._n = ledger, n
        self._summary = RevenueSummary(
            store, "line_revenue", ["product_line", "warehouse"]
        )
        self._ranking = KeyedTable(
            store, "top_lines_by_warehouse", ["warehouse"], null_keys=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        if not self._summary.exists:
            self._summary.start_from(self._ledger)
        affected_warehouses_df = self._summary.apply(batch_df).select("warehouse")
        revenue_df = self._summary.read(
            affected_warehouses_df if self._ranking.exists else None
        ).drop("order_count")
        ranking_df = top_n_per_group(
            revenue_df, ["warehouse"], "net_revenue", self._n, "rank_product"
        )
        ranking_df = self.store.working_copy(ranking_df)
        self._ranking.replace_keys(
            affected_warehouses_df.union(ranking_df.select("warehouse")), ranking_df
        )

    def result(self) -> DataFrame:
        return self._ranking.read()
