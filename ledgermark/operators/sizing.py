"""Measure intermediate results to choose an execution strategy.

Spark can only estimate the size of an aggregate, and by the time adaptive query execution has runtime
statistics, the large side of a join has already been shuffled. Measuring first avoids that shuffle and
prevents large results from being broadcast or processed in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ledgermark.sources.scratch import checkpoint

SMALL_TABLE_SETTING = "spark.ledgermark.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 << 20

# Upper bounds on broadcast hash table memory per row (slots, pointers and headers) and per value. Any column may be
# part of the join key, which is stored a second time.
_BYTES_PER_ROW, _BYTES_PER_VALUE = 112, 40


def small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes that may be broadcast or processed in a single task."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)))


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to re-read, with its row count and total bytes of string and binary data."""

    rows: DataFrame
    count: int
    text_bytes: int

    @property
    def size(self) -> int:
        """Upper bound on the broadcast size in bytes."""
        return (
            self.count * (_BYTES_PER_ROW + len(self.rows.columns) * _BYTES_PER_VALUE)
            + 2 * self.text_bytes
        )

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast or process in a single task."""
        return self.size <= small_table_bytes(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, otherwise sort-merge regardless of Spark's estimate."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def reshaped(self, rows: DataFrame) -> "Measured":
        """Reuse these statistics for a derived DataFrame that adds no rows and no string or binary data."""
        return Measured(rows, self.count, self.text_bytes)


def checkpoint_and_measure(rows: DataFrame) -> Measured:
    """Checkpoint a DataFrame with a flat schema and measure its size."""
    return measure_stored(checkpoint(rows))


def measure_stored(rows: DataFrame) -> Measured:
    """Measure the size of a DataFrame that is already materialized."""
    nested_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    if nested_cols:
        raise TypeError(f"Cannot measure nested columns: {', '.join(nested_cols)}")
    text_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_count, *byte_lengths = rows.agg(
        F.count("*"), *[F.sum(octet_length(name)) for name in text_cols]
    ).first()
    return Measured(rows, row_count, sum(length or 0 for length in byte_lengths))
