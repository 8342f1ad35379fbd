"""Distributed and in-memory connected components algorithms."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from ledgermark.sources.scratch import IterationCheckpoint, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's root (the smallest node), returned as ``parent``. Roots get no row.

    ``edges`` must be materialised and point from ``node`` to a smaller ``parent``. Alternating the large-star and
    small-star steps of Kiveris et al. (2014) takes a logarithmic number of rounds and never collects a node's
    adjacency list.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        # AQE splits skewed partitions (high-degree nodes) only if both sides of the join are read from storage.
        with staged(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        ) as least_parents:
            edges = checkpoint.save(next(steps)(edges, least_parents).distinct())
    return edges


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("child")).union(
        edges.select("parent", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("child") & (count("*") > 1)).alias("more"))
        .filter("more")
        .isEmpty()
    )


def _large_star(edges: DataFrame, least_parents: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined_df = edges.join(
        least_parents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, least_parents: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return edges.join(least_parents, "node").select(
        node.alias("node"), col("least").alias("parent")
    )
