"""Weighted k-means with convergence checks.

Spark ML computes the initial centroids. It may stop before converging or leave a cluster empty, so its result is
validated against the full dataset and refined until it meets the convergence criteria.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.cumulative import add_exclusive_prefix_sums, value_counts
from ledgermark.operators.joins import join_lookup, join_on
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.scratch import IterationCheckpoint, checkpoint

_MAX_ITERATIONS = 300

# Smaller distances are floating-point error and are treated as zero.
_SAME_DISTRIBUTION_TOLERANCE = 1e-7

Centroid = tuple[float, ...]


def assign_nearest_centroid(
    points: DataFrame, scales: Mapping[str, float], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the 1-based index of the nearest centroid as ``cluster``, and the ``squared_distance`` to it.

    ``scales`` maps each feature column to the divisor used to normalize it. Ties go to the first centroid.
    """
    distance_exprs = [
        " + ".join(
            f"pow((`{name}` - {coord!r}D) / {scale!r}D, 2)"
            for (name, scale), coord in zip(scales.items(), centroid)
        )
        for centroid in centroids
    ]
    min_distance = array_min("_squares")
    output_cols = {
        "cluster": array_position("_squares", min_distance).cast("int"),
        "squared_distance": min_distance,
    }
    return (
        points.withColumn("_squares", array(*map(expr, distance_exprs)))
        .withColumns(output_cols)
        .drop("_squares")
    )


def cluster_points(
    points: DataFrame,
    scales: Mapping[str, float],
    weight_col: str,
    k: int,
    tolerance: float,
) -> list[Centroid]:
    """Return ``k`` sorted centroids for distinct weighted points, or one per point if there are fewer than ``k``.

    Every cluster is non-empty, and its centroid lies within ``tolerance`` of the weighted mean of its points.
    ``points`` must not be empty and should be cheap to scan repeatedly.
    """
    features = array(*[col(name) / scale for name, scale in scales.items()])
    model = _fit_kmeans(
        points.select(array_to_vector(features).alias("features"), weight_col),
        weight_col,
        k,
        tolerance,
    )
    scaled_centroids = model.clusterCenters() if model else [np.zeros(len(scales))]
    scale_values = list(scales.values())
    centroids = [
        tuple((centroid * scale_values).tolist()) for centroid in scaled_centroids
    ]
    mean = array(
        *[
            F.sum(col(name) / scale * col(weight_col)) / F.sum(weight_col) * scale
            for name, scale in scales.items()
        ]
    )
    for _ in range(_MAX_ITERATIONS):
        centroids.sort()
        assignments = assign_nearest_centroid(points, scales, centroids)
        cluster_stats = sorted(
            assignments.groupBy("cluster")
            .agg(*alias_columns(mean=mean, reach=F.max("squared_distance")))
            .collect()
        )
        centroids = [centroids[row.cluster - 1] for row in cluster_stats]
        shifts = np.linalg.norm(
            np.subtract([row.mean for row in cluster_stats], centroids) / scale_values,
            axis=1,
        )
        if len(centroids) < k and any(row.reach for row in cluster_stats):
            farthest = (
                assignments.orderBy(desc("squared_distance"), *scales)
                .select(*scales)
                .first()
            )
            centroids.append(tuple(farthest))
        elif max(shifts) > tolerance:
            centroids = [tuple(row.mean) for row in cluster_stats]
        else:
            return centroids
    raise RuntimeError(f"The centres did not settle in {_MAX_ITERATIONS} iterations")


def cluster_by_category_shares(
    rows: DataFrame, entity_col: str, category_col: str, k: int, tolerance: float
) -> DataFrame:
    """Cluster entities by their distribution of rows across categories, returning each one's ``size`` and ``cluster``.

    A cluster's centroid is the category distribution of all its rows. No entity is closer to another centroid than
    to its own by more than ``tolerance``, and no cluster stays empty while another contains differing distributions.
    """
    category_counts = checkpoint(
        rows.groupBy(entity_col, category_col).agg(count("*").alias("rows"))
    )
    assignments = _assign_initial_clusters(
        category_counts, entity_col, category_col, k, tolerance
    )
    distances = col("distances")
    assigned_distance = get(distances, "cluster")
    min_distance = array_min(distances)
    checkpointer = IterationCheckpoint(rows.sparkSession)
    just_split = False
    for _ in range(_MAX_ITERATIONS):
        assignments = checkpointer.save(
            _add_centroid_distances(
                category_counts,
                assignments.select(entity_col, "size", "cluster"),
                entity_col,
                category_col,
                k,
            )
        )
        nonempty_clusters, max_improvement, farthest = assignments.agg(
            collect_set("cluster"),
            F.max(assigned_distance - min_distance),
            F.max(struct(assigned_distance.alias("distance"), entity_col)),
        ).first()
        if not nonempty_clusters:
            return assignments.drop("distances")
        if just_split or max_improvement > tolerance:
            assignments = assignments.withColumn(
                "cluster", (array_position(distances, min_distance) - 1).cast("int")
            )
            just_split = False
        elif (
            len(nonempty_clusters) < k
            and farthest.distance > _SAME_DISTRIBUTION_TOLERANCE
        ):
            # Seed an empty cluster with the farthest entity. Those with the same distribution move next iteration.
            empty_cluster = min(set(range(k)) - set(nonempty_clusters))
            updated_cluster = when(
                col(entity_col).eqNullSafe(farthest[entity_col]), empty_cluster
            ).otherwise(col("cluster"))
            assignments = assignments.withColumn("cluster", updated_cluster)
            just_split = True
        else:
            return assignments.drop("distances")
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} iterations")


def _fit_kmeans(
    distinct_vectors: DataFrame, weight_col: str, k: int, tolerance: float
) -> KMeansModel | None:
    """Fit a model with up to ``k`` centroids, or return None if ``k`` or the number of points is less than two.

    Spark ML fails when its initialization finds fewer centroids than requested. Random initialization from
    distinct points avoids this.
    """
    k = min(k, distinct_vectors.count())
    kmeans = KMeans(
        weightCol=weight_col,
        initMode="random",
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
        seed=1,
    )
    return kmeans.setK(k).fit(distinct_vectors) if k > 1 else None


def _assign_initial_clusters(
    category_counts: DataFrame,
    entity_col: str,
    category_col: str,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Return each entity's ``size`` and initial ``cluster`` by running Spark ML on sparse category-share vectors."""
    category_index = add_exclusive_prefix_sums(
        value_counts(category_counts, [category_col]),
        [],
        [category_col],
        dimension=lit(1),
    )
    counts = sort_array(collect_list(struct("dimension", "rows")))
    shares = transform("counts.rows", lambda rows: rows / col("size"))
    # Spark SQL has no sparse vector constructor, but can parse one from the JSON of its underlying struct.
    vector_struct = struct(
        *alias_columns(
            type=lit(0),
            size=lit(category_index.count),
            indices=col("counts.dimension"),
            values=shares,
        )
    )
    entity_vectors = checkpoint(
        join_lookup(category_counts, category_index, [category_col], "frequency")
        .groupBy(entity_col)
        .agg(*alias_columns(size=F.sum("rows"), counts=counts))
        .select(
            entity_col,
            "size",
            from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0].alias(
                "features"
            ),
        )
    )
    model = _fit_kmeans(
        entity_vectors.groupBy("features").agg(F.sum("size").alias("size")),
        "size",
        k,
        tolerance / 2,
    )
    return (
        model.setPredictionCol("cluster").transform(entity_vectors)
        if model
        else entity_vectors.withColumn("cluster", lit(0))
    )


def _add_centroid_distances(
    category_counts: DataFrame,
    assignments: DataFrame,
    entity_col: str,
    category_col: str,
    k: int,
) -> DataFrame:
    """Add each entity's ``distances`` to the centroids, with null for empty clusters.

    The centroids stay in a DataFrame with one row per category, so the result is exact for any number of categories.
    """
    row_count = col("rows")
    share = col("rows") / col("size")
    assigned_counts = join_on(category_counts, assignments, [entity_col])
    cluster_sums = {
        f"rows_{j}": F.sum(when(col("cluster") == j, row_count).otherwise(0))
        for j in range(k)
    }
    centroids = checkpoint_and_measure(
        assigned_counts.groupBy(category_col).agg(
            *alias_columns(frequency=count("*"), **cluster_sums)
        )
    )
    totals = centroids.rows.agg(
        *[struct(F.sum(name), F.sum(col(name) ** 2)) for name in cluster_sums]
    ).first()
    distances = []
    for name, (cluster_size, sum_of_squares) in zip(cluster_sums, totals, strict=True):
        if cluster_size:
            squared_distance = (
                F.sum(share * (share - 2 * col(name) / cluster_size))
                + sum_of_squares / cluster_size**2
            )
            distances.append(sqrt(greatest(squared_distance, lit(0.0))))
        else:
            distances.append(lit(None).cast("double"))
    grouped_by_entity = join_lookup(
        assigned_counts, centroids, [category_col], "frequency"
    ).groupBy(*assignments.columns)
    return grouped_by_entity.agg(array(*distances).alias("distances"))
