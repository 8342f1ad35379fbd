"""Near-duplicate detection by an exact Jaccard self-join of word n-gram sets, using prefix trees.

1. Count all shingles in the corpus and order them rarest first. Two similar sets must share one of their first few
   tokens, their *prefix*. Prefix filtering prunes most documents, whose prefix overlaps no other set.
2. The remaining sets become graph *nodes*. Sets that are identical, or similar and differing only in tokens unique
   to each, have the same links and are merged into one node.
3. Nodes that share prefix tokens are compared in tries (``tile_join``), and the resulting spanning forests are
   merged into connected components.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct

from ledgermark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    segment_sums,
)
from ledgermark.llm.prefix_tree import meets_jaccard_threshold
from ledgermark.llm.shingles import digest, build_shingle_sets
from ledgermark.llm.text_shards import SHARD_BYTES, KeyCounter, TextShards
from ledgermark.llm.tile_join import TileJoin, find_component_roots
from ledgermark.llm.verdicts import filter_by_verdicts
from ledgermark.sources.scratch import stage, workspace

# Default and minimum nodes per block. Blocks shrink towards the minimum if the default would leave tasks idle.
BLOCK_NODES, _LEAST_BLOCK_NODES = 256, 64
# A node's weight towards the block size is its token count divided by this value, with a minimum of 1.
_TOKENS_PER_NODE = 4096

_SET_METADATA_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, leads boolean, first_id long, copies long, "
    "node_key binary, node long, prefix array<long>, tokens binary"
)


def find_near_copies(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by hash. A text shorter than
    ``width`` words is a single shingle. Null, empty and blank texts have no shingles and are never linked.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
    null if all are null), ``n_links`` (the number of directly linked rows), ``kept`` (true for exactly one row per
    component, which has that id) and ``row_key``. Identical rows are linked like any other duplicates. Other columns
    are ignored, and empty input yields empty output. ``shard_bytes`` and ``block_nodes`` bound per-task memory and
    do not affect the result.

    Counting links is quadratic in the number of distinct sets in a group. With ``count_links=False``, ``n_links`` is
    omitted and a densely connected group takes linear time.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    shards = TextShards(docs, shard_bytes)
    frequencies, counter = shards.count_keys(
        lambda shard: build_shingle_sets(shard["text"], width).hashes
    )
    build_metadata = partial(
        _build_set_metadata, counter=counter, width=width, threshold=threshold
    )
    with workspace() as save:
        metadata_df = save(
            shards.map_with(frequencies, build_metadata, _SET_METADATA_SCHEMA)
        )
        metadata_df = metadata_df.withColumn(
            "rank", struct(isnull("doc_id").alias("unnumbered"), "doc_id", "row_key")
        )
        sets_df = metadata_df.filter(col("node").isNotNull())
        nodes_df = save(_merge_identical_sets(sets_df))
        block_nodes = min(
            block_nodes, max(nodes_df.count() // shards.tasks, _LEAST_BLOCK_NODES)
        )
        forests_df = TileJoin(
            sets_df, threshold, block_nodes, shards.tasks, save
        ).forests(nodes_df, count_links)
        result_df = metadata_df.join(
            _summarise_components(nodes_df, forests_df, save), "node_key", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(leader.doc_id, first_id) AS component_id",
            "coalesce(n_links, copies - 1) AS n_links",
            "leads AND (leader IS NULL OR leader = rank) AS kept",
            "row_key",
        )
        return stage(result_df if count_links else result_df.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows that ``find_near_copies`` marks as kept, one per component, preserving all columns."""
    return filter_by_verdicts(
        docs, find_near_copies(docs, width, similarity, count_links=False)
    )


def _build_set_metadata(
    shard: int,
    docs: pa.Table,
    frequencies: pa.Table,
    counter: KeyCounter,
    width: int,
    threshold: Fraction,
) -> pa.Table:
    """Return one metadata row per document. The first row of each candidate set also holds its sorted shared tokens."""
    sets = build_shingle_sets(docs["text"], width)
    _, frequency = counter.read(sets.hashes, frequencies)
    is_shared = frequency > 1
    # Pack the frequency's binary exponent into the bits above the shingle hash so that tokens sort rarest first.
    tokens = np.frexp(frequency[is_shared])[1].astype(np.int64) << 58 | (
        sets.hashes[is_shared] >> 6
    ).view(np.int64)
    sizes = np.diff(sets.offsets)
    shared_sizes = segment_sums(is_shared, sets.offsets)
    token_offsets = lengths_to_offsets(shared_sizes)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.where(sizes > 0, shared_sizes - min_overlap + 1, 0)
    is_mergeable = meets_jaccard_threshold(shared_sizes, 2 * sizes, threshold)

    _, first_rows, doc_counts = np.unique(
        sets.set_of_text, return_index=True, return_counts=True
    )
    node_keys = list(sets.digests)
    sorted_tokens = [tokens[:0]] * len(docs)
    prefixes = [tokens[:0]] * len(docs)
    for set_idx in np.flatnonzero(prefix_sizes > 0):
        set_tokens = np.sort(
            tokens[token_offsets[set_idx] : token_offsets[set_idx + 1]]
        )
        sorted_tokens[first_rows[set_idx]], prefixes[first_rows[set_idx]] = (
            set_tokens,
            set_tokens[: prefix_sizes[set_idx]],
        )
        if is_mergeable[set_idx]:
            node_keys[set_idx] = digest(np.append(set_tokens, sizes[set_idx]))

    row_idx = np.arange(len(docs))
    has_words = sizes[sets.set_of_text] > 0
    first_row_idx = np.where(has_words, first_rows[sets.set_of_text], row_idx)
    token_counts = np.array([len(set_tokens) for set_tokens in sorted_tokens])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "row_key": docs["row_key"],
            "n_shingles": sizes[sets.set_of_text],
            "leads": first_row_idx == row_idx,
            "first_id": docs["doc_id"].take(first_row_idx),
            "copies": np.where(has_words, doc_counts[sets.set_of_text], 1),
            "node_key": pa.array(node_keys, pa.binary()).take(sets.set_of_text),
            "node": pa.array(shard << 32 | row_idx, mask=token_counts == 0),
            "prefix": to_list_array(
                np.concatenate(prefixes),
                lengths_to_offsets([len(prefix) for prefix in prefixes]),
            ),
            "tokens": pack_binary_array(
                np.concatenate(sorted_tokens), lengths_to_offsets(token_counts)
            ),
        }
    )


def _merge_identical_sets(sets_df: DataFrame) -> DataFrame:
    """Merge sets across shards into one node per ``node_key``, with its document count and minimum ``rank``."""
    return sets_df.groupBy("node_key").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("members"),
        F.min("rank").alias("rank"),
        greatest(F.max("n_shingles") / _TOKENS_PER_NODE, lit(1)).alias("weight"),
    )


def _summarise_components(
    nodes_df: DataFrame, forests_df: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """For each ``node_key``, return its component's minimum rank as ``leader`` and the per-document ``n_links``."""
    link_counts_df = forests_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_roots_df = save(
        nodes_df.join(find_component_roots(forests_df), "node", "left")
        .join(link_counts_df, "node", "left")
        .selectExpr(
            "node_key",
            "rank",
            "coalesce(parent, node) AS root",
            "members - 1 + coalesce(links, 0) AS n_links",
        )
    )
    leaders_df = save(node_roots_df.groupBy("root").agg(F.min("rank").alias("leader")))
    return save(
        node_roots_df.join(leaders_df, "root").select("node_key", "leader", "n_links")
    )
