"""Distributed similarity self-join of ordered sets, partitioned across prefix trees of bounded size.

Sets are grouped by shared prefix tokens into *families*, which are hash-partitioned into *blocks*. A *tile* pairs one
block (the build side, indexed in a trie) with one *lane* (a partition of the sets that probe that block). Each tile
outputs link counts and a spanning forest instead of the matching pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgermark.llm.arrays import unpack_binary_array
from ledgermark.llm.components import connected_components, label_components
from ledgermark.llm.prefix_tree import PrefixTree, to_bitsets

_NODE_COLUMNS = ["node", "members", "weight"]
_BLOCK_COLUMNS = ["family", "block"]


@dataclass(frozen=True)
class TileJoin:
    """Similarity self-join over a materialized ``sets`` table.

    ``sets`` has the columns ``node``, ``n_shingles``, ``tokens`` and ``prefix``, the last two limited to shared tokens.

    ``save`` materializes intermediate tables. Both sides of a join on potentially skewed keys are materialized first,
    because adaptive query execution can only split a hot key in that case.
    """

    sets: DataFrame
    threshold: Fraction
    block_weight: int
    tasks: int
    save: Callable[[DataFrame], DataFrame]

    def forests(self, nodes: DataFrame, count_links: bool) -> DataFrame:
        """Return spanning forest rows: a ``node``, a connected ``parent`` and a partial ``links`` count.

        Links are weighted by ``members``. With ``count_links``, every candidate pair is compared exactly once.
        Otherwise, nodes of a large family that are already known to be connected are not compared, so only the
        connected components are complete.
        """
        postings = self._shared_prefixes(nodes)
        assignments = self._split(
            postings.groupBy(*_NODE_COLUMNS).agg(F.min("first").alias("family")),
            ["family"],
            "block",
        )
        large_families = assignments.filter("blocks > 2")
        if count_links or large_families.isEmpty():
            return self._join(assignments, self._visits(postings, assignments))

        # Probing one block is usually enough to connect nearly all of a family. Each large component found this way
        # becomes its own family, with a negative ID to mark it as already connected.
        first_pass = self._join(
            large_families.filter("block = 0"),
            large_families.filter("block > 0").withColumn("block", lit(0)),
        )
        components = find_component_roots(first_pass)
        large_components = self.save(
            components.groupBy("parent")
            .count()
            .filter(col("count") >= self.block_weight)
        )
        with_roots = assignments.join(
            components.join(large_components, "parent", "left_semi"), "node", "left"
        )
        assignments = self._split(
            with_roots.selectExpr(
                *_NODE_COLUMNS, "coalesce(-1 - parent, family) AS family"
            ),
            ["family"],
            "block",
        )
        return first_pass.union(
            self._join(assignments, self._visits(postings, assignments))
        )

    def _shared_prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return postings for each ``token`` in more than one prefix, with its smallest node as ``first``."""
        postings = nodes.join(self.sets.select("node", "prefix"), "node")
        postings = postings.select(*_NODE_COLUMNS, explode("prefix").alias("token"))
        token_stats = postings.groupBy("token").agg(
            F.min("node").alias("first"), count("*").alias("holders")
        )
        return self.save(
            postings.join(
                self.save(token_stats.filter("holders > 1").drop("holders")), "token"
            )
        )

    def _visits(self, postings: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the blocks that each node must probe.

        These are all blocks of earlier families that share a prefix token with it, and the earlier blocks of its own.
        """
        family_postings = postings.join(
            assignments.select("node", "family", "blocks"), "node"
        )
        token_families = self.save(
            family_postings.selectExpr(
                "token", "family AS host", "blocks AS visited"
            ).distinct()
        )
        cross_family = (
            family_postings.join(token_families, "token")
            .filter("host < family")
            .select(*_NODE_COLUMNS, "host", "visited")
            .distinct()
        )
        same_family = assignments.filter("block > 0 AND family >= 0").select(
            *_NODE_COLUMNS, *_BLOCK_COLUMNS
        )
        return cross_family.union(same_family).select(
            *_NODE_COLUMNS,
            col("host").alias("family"),
            _explode_range("visited").alias("block"),
        )

    def _join(self, assignments: DataFrame, probes: DataFrame) -> DataFrame:
        """Join each block with itself and with the nodes that probe it."""
        probe_side = self._split(probes, _BLOCK_COLUMNS, "lane")
        threshold = self.threshold
        lane_counts = probe_side.select(*_BLOCK_COLUMNS, "lanes").distinct()
        build_side = (
            assignments.join(lane_counts, _BLOCK_COLUMNS, "left")
            .fillna({"lanes": 1})
            .withColumn("lane", _explode_range("lanes"))
        )
        tile_cols = [*_BLOCK_COLUMNS, "lane", "node", "members"]
        return self.save(
            build_side.select(*tile_cols, lit(True).alias("resident"))
            .union(probe_side.select(*tile_cols, lit(False)))
            .join(self.sets.select("node", "n_shingles", "tokens"), "node")
            .repartition(self.tasks, *_BLOCK_COLUMNS, "lane")
            .groupBy(*_BLOCK_COLUMNS, "lane")
            .applyInArrow(
                lambda tile: _join_tile(tile, threshold),
                "node long, parent long, links long",
            )
        )

    def _split(
        self, nodes: DataFrame, group_cols: Sequence[str], bucket_col: str
    ) -> DataFrame:
        """Hash each group's nodes into buckets with a total weight of about ``block_weight`` each.

        Adds the bucket index as ``bucket_col`` and the group's bucket count under the plural of that name.
        """
        nodes = self.save(nodes)
        count_col = f"{bucket_col}s"
        bucket_counts = self.save(
            nodes.groupBy(*group_cols).agg(
                ceil(F.sum("weight") / self.block_weight).alias(count_col)
            )
        )
        return self.save(
            nodes.join(bucket_counts, list(group_cols)).withColumn(
                bucket_col, pmod(xxhash64("node", *group_cols), col(count_col))
            )
        )


def find_component_roots(forests: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node of its connected component as ``parent``."""
    return connected_components(
        forests.filter("parent < node").select("node", "parent")
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched node in the tile with its component's smallest node and its number of linked documents."""
    tile = tile.sort_by("node")
    nodes, member_counts, sizes, is_build = (
        tile[name].to_numpy() for name in ("node", "members", "n_shingles", "resident")
    )
    bitsets = to_bitsets(*unpack_binary_array(tile["tokens"], np.int64))
    build_idx = np.flatnonzero(is_build)
    probe_idx = np.flatnonzero(~is_build | (tile["lane"][0].as_py() == 0))
    probe_hits, build_hits = PrefixTree(bitsets[build_idx], sizes[build_idx]).search(
        bitsets[probe_idx], sizes[probe_idx], threshold
    )
    left = probe_idx[probe_hits]
    right = build_idx[build_hits]
    is_unique_pair = ~is_build[left] | (left > right)
    left = left[is_unique_pair]
    right = right[is_unique_pair]

    link_counts = np.bincount(
        np.r_[left, right], member_counts[np.r_[right, left]], len(nodes)
    ).astype(np.int64)
    parents = nodes[label_components(len(nodes), left, right)]
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "parent": parents[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )
