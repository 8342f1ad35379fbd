"""Order feed monitoring: hourly message volume and inactivity gaps per series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, unix_micros

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.dates import (
    MICROS_PER_HOUR,
    time_bucket,
    to_utc_date,
    truncate_to_utc_hour,
)
from ledgermark.functions.money import MONEY_TYPE, money_sum
from ledgermark.operators.joins import with_group_totals
from ledgermark.orders.revenue import SERIES_KEYS
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.sources.keyed import KeyedTable
from ledgermark.sources.store import Store
from ledgermark.streaming.deliveries import MessageDeduplicator
from ledgermark.streaming.runner import StreamJob


class HourlyPaymentMix(StreamJob):
    """Aggregate message count, late message count and gross amount by UTC hour, client type and payment method.

    A message is late if it was sent on a later day than its order date.
    """

    _KEYS = ("hour_start", "client_type", "payment")

    def __init__(self, store: Store):
        super().__init__(store)
        self._counts = KeyedTable(
            store,
            "hourly_payment_mix",
            self._KEYS,
            to_utc_date("hour_start"),
            null_keys=True,
        )
        self._log = MessageDeduplicator(store)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_cols = alias_columns(
            hour_start=truncate_to_utc_hour("sent_at"),
            is_late=to_utc_date("sent_at") > col("order_date"),
        )
        timestamped_df = stream_df.filter(col("sent_at").isNotNull())
        return timestamped_df.select(
            "message_id", *time_cols, "client_type", "payment", "total"
        )

    def apply(self, batch_df: DataFrame) -> None:
        agg_exprs = alias_columns(
            messages=count("*"),
            late_messages=count_if("is_late"),
            gross_amount=money_sum("total").cast(MONEY_TYPE),
        )
        self._counts.add(
            self._log.admit(batch_df).groupBy(*self._KEYS).agg(*agg_exprs), "messages"
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class SalesGaps(StreamJob):
    """Detect gaps of more than ``hours`` without a message for a series. ``gap_end`` is null for open gaps.

    ``closed_gaps`` and ``last_seen`` together store each series' activity sessions, and are updated only for the
    series in a batch. A late message can merge or extend sessions, and so split or remove a gap. ``open_gaps`` is
    derived from ``last_seen``, which has one row per series.
    """

    _OPEN = "open_gaps"

    def __init__(self, store: Store, hours: int = 72):
        super().__init__(store)
        self._hours = hours
        self._closed = KeyedTable(store, "closed_gaps", SERIES_KEYS, null_keys=True)
        self._last_seen = KeyedTable(store, "last_seen", SERIES_KEYS, null_keys=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("sent_at").isNotNull()).select(
            *SERIES_KEYS, "sent_at"
        )

    def apply(self, batch_df: DataFrame) -> None:
        # A time bucket as long as the gap threshold cannot contain a gap, so only its first and last message matter.
        time_buckets = batch_df.groupBy(
            *SERIES_KEYS, time_bucket("sent_at", self._hours).alias("slot")
        )
        sessions_df = time_buckets.agg(
            *alias_columns(first=F.min("sent_at"), last=F.max("sent_at"))
        ).drop("slot")
        if self._last_seen.exists:
            for table, end_col in (
                (self._closed, "gap_start"),
                (self._last_seen, "last_seen"),
            ):
                sessions_df = sessions_df.union(
                    table.lookup(batch_df.select(*SERIES_KEYS)).select(
                        *SERIES_KEYS, "active_since", end_col
                    )
                )
        sessions_df = self.store.working_copy(self._merged(sessions_df)).toDF(
            *SERIES_KEYS, "active_since", "gap_start", "gap_end"
        )
        latest_sessions_df = (
            sessions_df.filter("gap_end IS NULL")
            .drop("gap_end")
            .withColumnRenamed("gap_start", "last_seen")
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self._closed.replace_keys(
                sessions_df.select(*SERIES_KEYS),
                sessions_df.filter("gap_end IS NOT NULL"),
            ),
            lambda: self._last_seen.replace_keys(
                latest_sessions_df.select(*SERIES_KEYS), latest_sessions_df
            ),
        )

        series_df = with_group_totals(
            self._last_seen.read(), [], latest=F.max("last_seen")
        )
        inactive_df = series_df.filter(self._is_gap(col("last_seen"), col("latest")))
        self.store.replace(
            self._OPEN,
            inactive_df.select(*SERIES_KEYS, col("last_seen").alias("gap_start")),
        )

    def result(self) -> DataFrame:
        closed_gaps_df = self._closed.read().drop("active_since")
        return closed_gaps_df.unionByName(
            self.store.read(self._OPEN), allowMissingColumns=True
        )

    def _is_gap(self, start_ts: Column, end_ts: Column) -> Column:
        return (
            unix_micros(end_ts) - unix_micros(start_ts) > self._hours * MICROS_PER_HOUR
        )

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within the gap threshold, and add the next session's start time."""
        series_window = Window.partitionBy(*SERIES_KEYS).orderBy("first", "last")
        max_prior_end = F.max("last").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "follows_gap", self._is_gap(max_prior_end, col("first"))
            )
            .withColumn("span", count_if("follows_gap").over(series_window))
            .groupBy(*SERIES_KEYS, "span")
            .agg(*alias_columns(first=F.min("first"), last=F.max("last")))
            .select(
                *SERIES_KEYS,
                "first",
                "last",
                lead("first").over(series_window).alias("next_first")
            )
        )
