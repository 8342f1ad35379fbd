"""Upserts into plain Parquet tables that are hash-bucketed and sorted by key.

A lookup reads, and an upsert rewrites, only the buckets that its keys hash to. Any Parquet reader that opens
the table's folder sees only the current rows. For large tables the keys are broadcast, so the stored rows,
which are already bucketed, need no shuffle.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, shiftright, xxhash64

from ledgermark.functions.columns import ColumnOrName
from ledgermark.operators.joins import join_on
from ledgermark.operators.sizing import measure_stored, small_table_bytes
from ledgermark.sources.store import Store

# Rows per bucket is roughly this value times the bucket count, so bucket count and size grow together: 32 buckets
# for 300,000 rows, 2,048 for a billion and 65,536 for a trillion.
ROWS_PER_BUCKET_SQUARED = 400

# Roughly how many rows a task can sort without spilling. Below this, stored rows are simply shuffled.
ROWS_PER_TASK = 1_000_000

# Broadcasts run sequentially regardless of cluster size, so key sets that need more fall back to a shuffle join.
MAX_BROADCASTS = 64

# An upsert that does not shuffle a bucket adds a file to it. At this file count, the next upsert compacts them.
MOST_FILES_PER_BUCKET = 8


def sequential_id_block(id_column: str) -> Column:
    """Return a ``locality`` expression for increasing ids, so that the ids of one batch land in few buckets."""
    return shiftright(id_column, 10)


class KeyLocations(NamedTuple):
    """The bucket locations of a set of keys, valid until the table is next written.

    ``touched`` holds the key count per bucket. ``ranges`` pairs the rows of each bucket range with a small broadcast
    of its keys, and is empty for a shuffle join. ``are_stored`` means those keys all exist in the table.
    """

    touched: dict[int, int]
    ranges: Sequence[tuple[DataFrame, DataFrame]] = ()
    are_stored: bool = False


class KeyedTable:
    """A table in a store that supports upserts by key; a key may have multiple rows.

    Rows with the same value of ``locality``, an expression over the keys, share a bucket. With ``null_keys``, keys
    are compared null-safely; otherwise they must not be null.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        locality: ColumnOrName | None = None,
        null_keys: bool = False,
    ):
        self._store = store
        self._name = name
        self._keys = list(keys)
        self._hash = xxhash64(*keys) if locality is None else xxhash64(locality)
        self._join = (
            join_on
            if null_keys
            else lambda left, right, on, how: left.join(right, on, how)
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._name in self._store

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._store.read(self._name)

    def create(
        self,
        rows: DataFrame,
        max_rows: int,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write the whole table, with a bucket count sized for ``max_rows``.

        If a key has a few candidate rows, ``deduplicate`` returns those to keep. Its input is partitioned by an extra
        ``bucket`` column, which it must preserve; a window over that column and the keys needs no second shuffle.
        """
        num_buckets = _choose_bucket_count(max_rows)
        if deduplicate is None:
            self._write(rows, num_buckets, max_rows)
            return
        num_tasks = max(
            math.ceil(max_rows / ROWS_PER_TASK),
            self._store.spark.sparkContext.defaultParallelism,
        )
        bucketed_df = rows.withColumn("bucket", self._bucket(num_buckets).cast("int"))
        deduplicated_df = deduplicate(
            bucketed_df.repartitionById(min(num_tasks, num_buckets), "bucket")
        )
        self._store.replace_buckets(
            self._name,
            [deduplicated_df.sortWithinPartitions("bucket", *self._keys)],
            num_buckets,
            max_rows,
        )

    def locate(self, keys: DataFrame) -> KeyLocations:
        """Locate keys once, so that a ``lookup`` and a subsequent ``replace_keys`` can reuse the result."""
        affected_buckets = self._rows_per_bucket(keys)
        return (
            self._ranges_with_keys(affected_buckets, keys)
            if self._store.is_updating
            else KeyLocations(affected_buckets)
        )

    def lookup(
        self,
        lookup_keys: DataFrame,
        columns: Sequence[str] = (),
        located: KeyLocations | None = None,
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys``, whose key columns must include those used by ``locality``.

        Pass ``columns`` when little more than the keys is needed. They are then read in the same scan that finds
        the keys, whereas fetching full rows from a large table can take a second scan.
        """
        affected_buckets, ranges, _ = located or (
            KeyLocations(self._rows_per_bucket(lookup_keys))
            if columns
            else self.locate(lookup_keys)
        )
        if ranges and not columns:
            matched_dfs = [
                self._store.working_copy(self._filter(stored_df, keys, "left_semi"))
                for stored_df, keys in ranges
            ]
            return reduce(DataFrame.union, matched_dfs)
        stored_df = self._store.read(self._name, affected_buckets).select(
            list(columns) or "*"
        )
        if columns and self._store.is_updating and self._are_large(affected_buckets):
            measured_keys = measure_stored(
                self._store.working_copy(lookup_keys.distinct())
            )
            keys = (
                measured_keys.join_side
                if measured_keys.is_small
                else measured_keys.rows
            )
            return self._store.working_copy(self._filter(stored_df, keys, "left_semi"))
        return self._filter(stored_df, lookup_keys.distinct(), "left_semi")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return a materialized copy of them for use during the update."""
        rows = self._store.working_copy(rows)
        self.replace_keys(rows.select(self._keys), rows)
        return rows

    def add(self, deltas: DataFrame, count_column: str) -> DataFrame:
        """Add signed deltas, one row per key, to the stored sums and return the affected keys.

        A key is deleted when its ``count_column`` drops to zero.
        """
        deltas = self._store.working_copy(deltas)
        keys = deltas.select(self._keys)
        if self.exists:
            sums = [
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in deltas.dtypes
                if name not in self._keys
            ]
            deltas = (
                deltas.unionByName(self.lookup(keys)).groupBy(self._keys).agg(*sums)
            )
        self.replace_keys(keys, deltas.filter(col(count_column) != 0))
        return keys

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        replaced_rows: DataFrame | None = None,
        located: KeyLocations | None = None,
    ) -> None:
        """Delete the stored rows matching ``keys`` and insert ``rows``.

        ``keys`` is evaluated several times. It must contain every key in ``rows`` and may contain others. If the
        matching stored rows have already been looked up, pass them as ``replaced_rows`` to avoid a second lookup.
        Passing ``located`` also avoids assigning the keys to buckets again.
        """
        if not self.exists:
            self.create(rows, keys.count())
        elif affected_buckets := (
            located.touched if located else self._rows_per_bucket(keys)
        ):
            num_buckets, _, stored_count = self._store[self._name].buckets
            incoming_count = sum(affected_buckets.values())
            if _choose_bucket_count(stored_count + incoming_count) > num_buckets:
                stored_count = self.read().count()
            # The whole table is rebucketed each time it grows fourfold.
            target_num_buckets = max(
                num_buckets, _choose_bucket_count(stored_count + incoming_count)
            )
            only = affected_buckets if target_num_buckets == num_buckets else None
            stored_df = self._store.read(self._name, only)
            delete_keys = (keys if replaced_rows is None else replaced_rows).select(
                self._keys
            )
            can_skip_shuffle = only and len(
                stored_df.inputFiles()
            ) < MOST_FILES_PER_BUCKET * len(only)
            if can_skip_shuffle and not (located and located.are_stored):
                located = self._ranges_with_keys(
                    affected_buckets, delete_keys, are_stored=replaced_rows is not None
                )
            if can_skip_shuffle and (ranges := located.ranges):
                new_df = stored_df.limit(0).unionByName(rows)
                unchanged = [
                    self._filter(range_df, range_keys, "left_anti").to(new_df.schema)
                    for range_df, range_keys in ranges
                ]
                self._write(
                    new_df, num_buckets, stored_count + incoming_count, only, unchanged
                )
            else:
                unchanged = self._filter(
                    stored_df, keys.select(self._keys).distinct(), "left_anti"
                )
                self._write(
                    unchanged.unionByName(rows),
                    target_num_buckets,
                    stored_count + incoming_count,
                    only,
                )

    def _filter(self, stored_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return self._join(stored_df, keys, keys.columns, how).select(stored_df.columns)

    def _are_large(self, buckets: Iterable[int]) -> bool:
        """Return whether these buckets are estimated to hold too many rows for a plain shuffle."""
        _, populated_buckets, stored_count = self._store[self._name].buckets
        return len(
            set(buckets).intersection(populated_buckets)
        ) * stored_count > ROWS_PER_TASK * len(populated_buckets)

    def _ranges_with_keys(
        self,
        affected_buckets: dict[int, int],
        keys: DataFrame,
        are_stored: bool = False,
    ) -> KeyLocations:
        """Split the affected buckets into ranges whose keys can be broadcast, unless a shuffle join is preferable.

        A large key set is first reduced to the keys that exist in the table, using a semi join on the key columns only.
        """
        if not self._are_large(affected_buckets):
            return KeyLocations(affected_buckets)
        spark, (_, populated_buckets, stored_count) = (
            self._store.spark,
            self._store[self._name].buckets,
        )
        buckets = sorted(set(affected_buckets).intersection(populated_buckets))
        avg_bucket_rows = stored_count / len(populated_buckets)
        bucketed_keys = self._by_bucket(keys)
        measured_keys = measure_stored(bucketed_keys.drop("bucket"))
        if not (are_stored or measured_keys.is_small):
            existing_keys = self._filter(
                self._store.read(self._name, buckets).select(keys.columns),
                measured_keys.rows,
                "left_semi",
            )
            bucketed_keys = self._by_bucket(self._store.working_copy(existing_keys))
            measured_keys = measure_stored(bucketed_keys.drop("bucket"))
            are_stored = True

        key_counts = self._rows_per_bucket(measured_keys.rows)
        max_keys = (
            small_table_bytes(spark) * measured_keys.count // max(measured_keys.size, 1)
        )
        if (
            measured_keys.count > MAX_BROADCASTS * max_keys
            or max(key_counts.values(), default=0) > max_keys
        ):
            return KeyLocations(affected_buckets, are_stored=are_stored)
        # Spark spreads a scan across all cores, so limiting the buckets per range bounds the rows each task sorts.
        max_buckets = math.ceil(
            ROWS_PER_TASK * spark.sparkContext.defaultParallelism / avg_bucket_rows
        )
        ranges = []
        for bucket_range in _split_bucket_ranges(
            buckets, key_counts, max_buckets, max_keys
        ):
            range_keys = bucketed_keys.filter(
                col("bucket").between(bucket_range[0], bucket_range[-1])
            ).drop("bucket")
            ranges.append(
                (self._store.read(self._name, bucket_range), broadcast(range_keys))
            )
        return KeyLocations(affected_buckets, ranges, are_stored)

    def _by_bucket(self, keys: DataFrame) -> DataFrame:
        """Materialize the distinct keys, sorted by ``bucket`` so that range filters benefit from data skipping."""
        bucketed_keys = keys.distinct().withColumn(
            "bucket", self._bucket(self._store[self._name].buckets.count)
        )
        return self._store.working_copy(bucketed_keys.sortWithinPartitions("bucket"))

    def _rows_per_bucket(self, keys: DataFrame) -> dict[int, int]:
        return dict(
            keys.groupBy(self._bucket(self._store[self._name].buckets.count))
            .count()
            .collect()
        )

    def _write(
        self,
        rows: DataFrame,
        num_buckets: int,
        max_rows: int,
        only: dict[int, int] | None = None,
        prebucketed_dfs: Sequence[DataFrame] = (),
    ) -> None:
        rebalanced_df = rows.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_dfs = [
            rebalanced_df,
            *(
                df.withColumn("bucket", self._bucket(num_buckets))
                for df in prebucketed_dfs
            ),
        ]
        sorted_dfs = [
            df.sortWithinPartitions("bucket", *self._keys) for df in bucketed_dfs
        ]
        self._store.replace_buckets(self._name, sorted_dfs, num_buckets, max_rows, only)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(self._hash, lit(num_buckets))


def _choose_bucket_count(rows: int) -> int:
    return 1 << math.isqrt(rows // ROWS_PER_BUCKET_SQUARED).bit_length()


def _split_bucket_ranges(
    buckets: Sequence[int],
    key_counts: Mapping[int, int],
    max_buckets: int,
    max_keys: int,
) -> list[list[int]]:
    ranges, remaining_capacity = [], 0
    for bucket in buckets:
        key_count = key_counts.get(bucket, 0)
        if (
            not ranges
            or key_count > remaining_capacity
            or len(ranges[-1]) == max_buckets
        ):
            ranges.append([])
            remaining_capacity = max_keys
        ranges[-1].append(bucket)
        remaining_capacity -= key_count
    return ranges
