"""Streaming ingestion of order files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from ledgermark.functions.columns import alias_columns
from ledgermark.plans.loading import (
    QUARANTINE,
    DUPLICATE_KEY_REASON,
    classify_order_lines,
)
from ledgermark.plans.order_book import get_order_table
from ledgermark.plans.parallel import run_in_parallel
from ledgermark.schemas import LINE_COLUMNS, ORDER_COLUMNS
from ledgermark.sources.keyed import KeyedTable, sequential_id_block
from ledgermark.sources.lines import numbered
from ledgermark.sources.records import (
    QUARANTINE_COLUMNS,
    extract_first_field,
    is_skipped,
)
from ledgermark.sources.store import Store
from ledgermark.streaming.runner import StreamJob


class OrderLoader(StreamJob):
    """Load a stream of numbered lines into ``orders`` and ``quarantine``, and track line counts per file.

    Deduplication keeps the lowest line ID per order number, even if it arrives last. Each stored order
    therefore retains its source line, so it can be quarantined if an earlier line arrives.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self._orders = get_order_table(store)
        self._quarantine = KeyedTable(
            store, QUARANTINE, ["line_id"], sequential_id_block("line_id")
        )
        self._account = KeyedTable(store, "file_account", ["file_name"], null_keys=True)

    def apply(self, batch_df: DataFrame) -> None:
        candidates_df = lines_df = batch_df.select(*LINE_COLUMNS)
        if self._orders.exists:
            existing_df = self._orders.lookup(
                lines_df.select(extract_first_field().alias("order_number"))
            )
            candidates_df = lines_df.union(existing_df.select(*LINE_COLUMNS))
        classified_df = self.store.working_copy(classify_order_lines(candidates_df))
        loaded_df = classified_df.filter("is_loaded").select(
            *LINE_COLUMNS, *ORDER_COLUMNS
        )
        rejected_df = classified_df.filter("NOT is_loaded").select(*QUARANTINE_COLUMNS)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self._orders.replace_keys(
                loaded_df.select("order_number"), loaded_df
            ),
            lambda: self._quarantine.replace_keys(
                rejected_df.select("line_id"), rejected_df
            ),
            lambda: self._account.add(
                _compute_file_count_deltas(lines_df, rejected_df), "line_count"
            ),
        )

    def result(self) -> DataFrame:
        return self._account.read()

    def orders(self) -> DataFrame:
        """Return the loaded orders."""
        return self._orders.read().select(*ORDER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the invalid and duplicate lines with their rejection reasons."""
        return self._quarantine.read()


class OrderFileLoader(OrderLoader):
    """An ``OrderLoader`` for CSV files streamed with ``sources.lines.read_text``.

    Lines are numbered in order of arrival: by batch, then by file name.
    """

    def apply(self, batch_df: DataFrame) -> None:
        prior_line_count = (
            self._account.read().agg(F.sum("line_count")).first()[0]
            if self._account.exists
            else 0
        )
        with numbered(batch_df, after_id=prior_line_count or 0) as lines_df:
            super().apply(lines_df)


def _compute_file_count_deltas(
    lines_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Compute a batch's count deltas per file. A superseded stored order decrements its file's ``loaded`` count."""
    is_duplicate = col("reason") == DUPLICATE_KEY_REASON
    line_flags_df = lines_df.select(
        "file_name", *alias_columns(line_count=lit(True), skipped=is_skipped())
    )
    reject_flags_df = rejected_df.select(
        "file_name", *alias_columns(invalid=~is_duplicate, repeated=is_duplicate)
    )
    flags_df = line_flags_df.unionByName(reject_flags_df, allowMissingColumns=True)
    counts_df = flags_df.groupBy("file_name").agg(
        *[count_if(name).alias(name) for name in flags_df.columns[1:]]
    )
    return counts_df.withColumn(
        "loaded", expr("line_count - skipped - invalid - repeated")
    )
