"""Deterministic shuffling of a table into training shards.

Rows are numbered, and a keyed Feistel permutation maps each row number to a position. Shard and slot are computed
from that position. The permutation is invertible, so the row number can also be recovered from a shard and slot.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    isnull,
    shiftright,
    struct,
    xxhash64,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.llm.arrays import mix64
from ledgermark.llm.tables import get_shuffle_partitions
from ledgermark.operators.cumulative import add_exclusive_prefix_sums
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.tables import create_local_df

_FEISTEL_ROUNDS = 6
# Row numbering uses at most 2 ** _MAX_RANGE_BITS hash ranges, which bounds the size of the broadcast offsets table.
_MAX_RANGE_BITS = 19


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1`` that needs no lookup table."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS),
            "<u8",
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk each value until it is in range, as the Feistel network's domain is up to four times ``size``."""
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & half_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: Sequence[str] | None = ("doc_id", "text"),
) -> DataFrame:
    """Add or overwrite the ``row_number``, ``shard`` and ``slot`` columns, preserving all others.

    Shard sizes differ by at most one row, and slots are consecutive from 0 within each shard. The assignment depends
    on the seed and the ``key`` values, but not on input order or partitioning. Null keys are treated like any other
    value. Rows with duplicate keys get distinct slots, and empty input produces empty output.

    ``key`` may be ``None`` for an unfiltered Parquet scan. Rows are then numbered by file path and row index, which
    avoids shuffling them and is deterministic for the same files.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = rows.drop("row_number", "shard", "slot")
    numbered_df, num_rows = (
        _number_rows_by_key(rows, key) if key else _number_rows_by_file_order(rows)
    )
    permutation = FeistelPermutation(num_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("position", permute("row_number")).select(
        "row.*",
        "row_number",
        (col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position div {num_shards:d}").alias("slot"),
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and return a DataFrame that reads it back.

    Each ``shard=N`` partition contains Parquet files that are in slot order when read in file name order. A shard
    may span many tasks.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)


def _number_rows_by_file_order(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``row_number``, ordered by file path and row index, and the total row count."""
    metadata = rows.metadataColumn("_metadata")
    indexed_df = rows.select(
        *alias_columns(
            row=struct("*"), file=metadata["file_path"], place=metadata["row_index"]
        )
    )
    file_stats = checkpoint_and_measure(
        indexed_df.groupBy("file").agg(
            *alias_columns(rows=count("*"), places=F.max("place") + 1)
        )
    )
    num_rows, expected_rows = file_stats.rows.agg(
        F.sum("rows"), F.sum("places")
    ).first()
    if num_rows != expected_rows:
        raise ValueError(
            "Filtered rows have gaps between their places, and must be numbered by a key"
        )
    offsets = add_exclusive_prefix_sums(file_stats, [], ["file"], offset=col("rows"))
    return (
        indexed_df.join(offsets.join_side, "file").selectExpr(
            "row", "offset + place AS row_number"
        ),
        num_rows or 0,
    )


def _number_rows_by_key(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``row_number``, ordered by key hash, and the total row count.

    The leading hash bits split the rows into balanced ranges without sampling, and a retried task assigns the
    same row numbers.
    """
    spark = rows.sparkSession
    range_bits = min((8 * get_shuffle_partitions(spark)).bit_length(), _MAX_RANGE_BITS)
    hashed_df = rows.select(
        *alias_columns(
            row=struct("*"), hash=xxhash64(*key), tie=xxhash64(*map(isnull, key), *key)
        )
    )
    bucketed_df = hashed_df.withColumn("range", shiftright("hash", 64 - range_bits))

    range_sizes = dict(sorted(bucketed_df.groupBy("range").count().collect()))
    offsets_df = create_local_df(
        spark,
        list(zip(range_sizes, accumulate(range_sizes.values(), initial=0))),
        "range long, offset long",
    )
    range_window = Window.partitionBy("range").orderBy("hash", "tie")
    row_number = col("offset") + F.row_number().over(range_window) - 1
    return bucketed_df.join(broadcast(offsets_df), "range").select(
        "row", row_number.alias("row_number")
    ), sum(range_sizes.values())
