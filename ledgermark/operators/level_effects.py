"""Jointly fitted effects for the levels of several categorical factors.

The ridge system matrix needs only the co-occurrence counts of level pairs, so the input is scanned once. With
few levels the system is solved directly on the driver; with many it stays a DataFrame and is solved with the
conjugate gradient method in Spark.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, get, inline, lit

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.labels import label_values
from ledgermark.operators.factors import lookup_factor_name
from ledgermark.operators.joins import join_lookup, join_on, with_group_totals
from ledgermark.operators.sizing import checkpoint_and_measure, measure_stored
from ledgermark.sources.scratch import IterationCheckpoint
from ledgermark.sources.tables import create_local_df

# The dense system matrix for this many levels takes 128 MB.
MAX_DIRECT_LEVELS = 4000

_FACTORS_PER_BLOCK = 3
_RELATIVE_RESIDUAL_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000
_LEVEL_KEYS = ["factor", "level"]


def compute_adjusted_means(
    rows: DataFrame,
    factors: Sequence[str],
    outcome: str,
    max_direct_levels: int = MAX_DIRECT_LEVELS,
) -> DataFrame:
    """Compute the ``size`` and ``adjusted_mean`` of a finite outcome for each ``factor`` and ``level``.

    The effects minimise the squared error around the overall mean plus an L2 penalty of 1. They are then
    centred within each factor, so that the size-weighted average of its adjusted means is the overall mean.
    """
    pair_stats = checkpoint_and_measure(_aggregate_level_pairs(rows, factors, outcome))
    is_diagonal = col("factor") == col("other_factor")
    levels_df = pair_stats.rows.filter(is_diagonal)
    cooccurrences_df = pair_stats.rows.filter(~is_diagonal).drop("total")
    level_count, mean = levels_df.agg(
        count("*"), coalesce(F.sum("total") / F.sum("size"), lit(0.0))
    ).first()
    equations_df = levels_df.select(
        *_LEVEL_KEYS, "size", (col("total") - col("size") * mean).alias("excess")
    )
    solve = (
        _solve_directly
        if pair_stats.is_small and level_count <= max_direct_levels
        else _solve_iteratively
    )
    size, effect = col("size"), col("effect")
    effects_df = with_group_totals(
        solve(equations_df, cooccurrences_df),
        ["factor"],
        shift=F.sum(size * effect) / F.sum(size),
    )
    factor_name = lookup_factor_name(factors).alias("factor")
    return effects_df.select(
        factor_name,
        "level",
        "size",
        (mean + effect - col("shift")).alias("adjusted_mean"),
    )


def _aggregate_level_pairs(
    rows: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Aggregate the ``size`` and outcome ``total`` per level and per pair of levels from different factors.

    Thirteen factors need 91 such groupings. To avoid expanding every row 91 times, the factors are split into
    a few blocks, rows are aggregated with one grouping set per pair of blocks, and the 91 are rolled up from those.
    """
    indices = range(len(factors))
    block_count = max(len(factors) // _FACTORS_PER_BLOCK, 2)
    blocks = [indices[start::block_count] for start in range(block_count)]
    grouping_sets = [sorted([*left, *right]) for left, right in combinations(blocks, 2)]
    counts_df = rows.groupingSets(
        [[factors[i] for i in grouping_set] for grouping_set in grouping_sets], *factors
    ).agg(*alias_columns(panel=F.grouping_id(), size=count("*"), total=F.sum(outcome)))

    factor_pair = inline(_get_grouping_set_pairs(grouping_sets, len(factors))).alias(
        "factor", "other_factor"
    )
    pairs_df = counts_df.withColumn("levels", array(*factors)).select(
        "levels", "size", "total", factor_pair
    )
    keys = alias_columns(
        level=get("levels", "factor"), other_level=get("levels", "other_factor")
    )
    return pairs_df.groupBy("factor", "other_factor", *keys).agg(
        *alias_columns(size=F.sum("size"), total=F.sum("total"))
    )


def _get_grouping_set_pairs(
    grouping_sets: Sequence[Sequence[int]], factor_count: int
) -> Column:
    """Map the grouping ID in ``panel`` to its factor pairs. Each pair is assigned to only one grouping set."""
    pairs_by_id, seen = {}, set()
    for grouping_set in grouping_sets:
        new_pairs = [
            pair
            for pair in combinations_with_replacement(grouping_set, 2)
            if pair not in seen
        ]
        seen.update(new_pairs)
        grouping_id = sum(
            1 << (factor_count - 1 - index)
            for index in range(factor_count)
            if index not in grouping_set
        )
        pairs_by_id[grouping_id] = expr(
            f"array({', '.join(f'struct{pair}' for pair in new_pairs)})"
        )
    return label_values("panel", pairs_by_id)


def _solve_directly(equations: DataFrame, crossings: DataFrame) -> DataFrame:
    """Solve on the driver with numpy. The caller has checked that both DataFrames are small enough to collect."""
    levels = equations.collect()
    level_index = {
        (level.factor, level.level): index for index, level in enumerate(levels)
    }
    ridge_matrix = np.diag([level.size + 1.0 for level in levels])
    for pair in crossings.collect():
        i = level_index[pair.factor, pair.level]
        j = level_index[pair.other_factor, pair.other_level]
        ridge_matrix[i, j] = ridge_matrix[j, i] = pair.size
    effects = np.linalg.solve(ridge_matrix, [level.excess for level in levels]).tolist()
    records = [
        (level.factor, level.level, level.size, effect)
        for level, effect in zip(levels, effects, strict=True)
    ]
    return create_local_df(
        equations.sparkSession,
        records,
        "factor int, level string, size bigint, effect double",
    )


def _solve_iteratively(equations: DataFrame, crossings: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients. Each matrix-vector product is a join and an aggregation."""
    pair_cols = ["factor", "level", "other_factor", "other_level"]
    symmetric_df = crossings.select(*pair_cols, "size").union(
        crossings.select(*pair_cols[2:], *pair_cols[:2], "size")
    )
    residual = col("residual")
    direction = col("direction")
    diagonal = col("size") + 1
    state_df = equations.select(
        *_LEVEL_KEYS,
        "size",
        *alias_columns(effect=lit(0.0), residual=col("excess"), direction=lit(0.0)),
    )
    measured_levels = measure_stored(equations)
    checkpointer = IterationCheckpoint(equations.sparkSession)
    squared_norms = []
    for _ in range(_MAX_ITERATIONS):
        squared_norms.append(
            state_df.agg(F.sum(residual * residual / diagonal)).first()[0]
        )
        if squared_norms[-1] <= squared_norms[0] * _RELATIVE_RESIDUAL_TOLERANCE**2:
            return state_df
        beta = squared_norms[-1] / squared_norms[-2] if len(squared_norms) > 1 else 0.0
        state_df = state_df.withColumn(
            "direction", residual / diagonal + beta * direction
        )
        lookup = measured_levels.reshaped(
            state_df.select(*_LEVEL_KEYS, "direction", col("size").alias("frequency"))
        )
        off_diagonal_product_df = (
            join_lookup(symmetric_df, lookup, _LEVEL_KEYS, "frequency")
            .groupBy(
                *alias_columns(factor=col("other_factor"), level=col("other_level"))
            )
            .agg(F.sum(col("size") * direction).alias("pull"))
        )
        state_df = checkpointer.save(
            join_on(state_df, off_diagonal_product_df, _LEVEL_KEYS, "left")
        )
        matvec = diagonal * direction + coalesce("pull", lit(0.0))
        alpha = squared_norms[-1] / state_df.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": col("effect") + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        state_df = state_df.withColumns(updates).drop("pull")
    raise RuntimeError(
        f"The level effects did not converge in {_MAX_ITERATIONS} iterations"
    )
