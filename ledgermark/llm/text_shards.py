"""Partitioning of a corpus into shards that fit in task memory, and corpus-wide key counts across those shards.

Multi-pass operators process the same shards in every pass. Spark reuses the exchange within a query plan, so the
texts are shuffled only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from ledgermark.llm.arrays import (
    differs_from_previous,
    mask_to_offsets,
    pack_binary_array,
    segment_sums,
    unpack_binary_array,
)
from ledgermark.llm.tables import get_shuffle_partitions
from ledgermark.llm.texts import ROW_BYTES, select_id_and_text
from ledgermark.llm.verdicts import row_key
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.scratch import staged

SHARD_BYTES = 2 << 20
# Counts saturate at this value; they only need to distinguish rare keys from frequent ones.
MAX_COUNT = np.iinfo(np.uint16).max

_PREFIX_BYTES = 32
_PREFIX_GROUPS_PER_SHARD = 4
_SHARDS_PER_TASK = 64
_TEXT_BYTES_PER_BUCKET = 12 << 20


class TextShards:
    """Documents partitioned into shards of about ``shard_bytes``, with columns ``doc_id``, ``text`` and ``row_key``.

    Texts with the same prefix are co-located, so most duplicates are handled locally before any further shuffle.
    Oversized prefix groups are salted to avoid skew. Results must not depend on which shard a row is assigned to.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        prefix_hash = xxhash64(substring(col("text").cast("binary"), 1, _PREFIX_BYTES))
        keyed_df = select_id_and_text(docs).withColumns(
            {"row_key": row_key(), "opening": prefix_hash}
        )
        with staged(
            keyed_df.groupBy("opening").agg(
                F.sum(octet_length("text") + ROW_BYTES).alias("bytes")
            )
        ) as group_sizes_df:
            self.total_bytes = group_sizes_df.agg(F.sum("bytes")).first()[0] or 0
            num_salts = ceil(col("bytes") * _PREFIX_GROUPS_PER_SHARD / shard_bytes)
            skewed_groups = checkpoint_and_measure(
                group_sizes_df.select("opening", num_salts.alias("parts")).filter(
                    "parts > 1"
                )
            )

        num_shards = self.total_bytes // shard_bytes + 1
        self.tasks = max(
            get_shuffle_partitions(docs.sparkSession), num_shards // _SHARDS_PER_TASK
        )
        shard_id = pmod(
            xxhash64("opening", pmod("row_key", col("parts"))), lit(num_shards)
        )
        sharded_df = keyed_df.join(skewed_groups.join_side, "opening", "left").select(
            shard_id.alias("shard"), "doc_id", "text", "row_key"
        )
        self._rows = sharded_df.repartition(self.tasks, "shard")

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(shard_id, docs)`` to each shard and union the results. Documents are sorted by id."""
        return self._rows.groupBy("shard").applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_docs(docs)), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but cogroup with ``other_df`` on ``shard`` and pass its rows as the third argument."""
        return (
            self._rows.groupBy("shard")
            .cogroup(other_df.groupBy("shard"))
            .applyInArrow(
                lambda key, docs, other_rows: func(
                    key[0].as_py(), _sort_docs(docs), other_rows
                ),
                schema,
            )
        )

    def count_keys(
        self, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> tuple[DataFrame, "KeyCounter"]:
        """Count the hashes that ``extract_keys`` returns for each shard, assuming about one per few bytes of text.

        Returns a DataFrame of corpus-wide counts to pass to ``map_with``, and the ``KeyCounter`` that decodes them.
        """
        counter = KeyCounter(
            max(self.tasks, self.total_bytes // _TEXT_BYTES_PER_BUCKET).bit_length()
        )
        requests_df = self.map(
            lambda shard_id, docs: counter.request(shard_id, extract_keys(docs)),
            "shard long, bucket long, keys binary, counts binary",
        )
        return (
            requests_df.groupBy("bucket").applyInArrow(
                _sum_bucket_counts, "shard long, bucket long, totals binary"
            ),
            counter,
        )


@dataclass(frozen=True)
class KeyCounter:
    """Provides each shard with the corpus-wide counts of its 64-bit hashes.

    A shard sends each distinct key once, as four bytes, to the bucket selected by the key's leading bits, and
    receives the totals in the same order. After truncation, about one key in 2,000 collides with another and their
    counts are combined. Collisions therefore never cause an undercount, and all shards see the same totals.
    """

    bucket_bits: int

    def read(
        self, keys: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard-local and corpus-wide counts of the keys that the shard passed to ``request``."""
        _, inverse, local_counts = np.unique(
            self._shorten(keys), return_inverse=True, return_counts=True
        )
        totals, _ = unpack_binary_array(
            responses.sort_by("bucket")["totals"], np.uint16
        )
        return local_counts[inverse], totals[inverse]

    def request(self, shard_id: int, keys: np.ndarray) -> pa.Table:
        """Pack a shard's distinct keys and their local counts into one row per bucket."""
        distinct_keys, counts = np.unique(self._shorten(keys), return_counts=True)
        buckets = (distinct_keys >> 32).astype(np.int64)
        offsets = mask_to_offsets(differs_from_previous(buckets))
        return pa.table(
            {
                "shard": np.full(len(offsets) - 1, shard_id),
                "bucket": buckets[offsets[:-1]],
                "keys": pack_binary_array(distinct_keys.astype(np.uint32), offsets),
                "counts": pack_binary_array(
                    np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets
                ),
            }
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (32 - self.bucket_bits)


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def _sum_bucket_counts(requests: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary_array(requests["keys"], np.uint32)
    counts, _ = unpack_binary_array(requests["counts"], np.uint16)
    order = np.argsort(keys)
    group_offsets = mask_to_offsets(differs_from_previous(keys[order]))
    totals = np.empty(len(keys), np.uint16)
    totals[order] = np.repeat(
        np.minimum(segment_sums(counts[order], group_offsets), MAX_COUNT),
        np.diff(group_offsets),
    )
    return requests.select(["shard", "bucket"]).append_column(
        "totals", pack_binary_array(totals, offsets)
    )
