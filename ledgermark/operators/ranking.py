"""Ranking and top-N operators. Ties always share a rank, and null sorts as the highest value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    get,
    lit,
    pmod,
    rank,
    sort_array,
    when,
)

from ledgermark.functions.columns import ascending, descending, alias_columns
from ledgermark.operators.cumulative import (
    cumulative_counts,
    add_exclusive_prefix_sums,
    value_counts,
)
from ledgermark.operators.joins import join_lookup, with_group_totals
from ledgermark.operators.sizing import Measured, checkpoint_and_measure
from ledgermark.sources.scratch import checkpoint


def rank_in_group(group_cols: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Return a window expression for each row's rank within its group. Intended for aggregated data."""
    return rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the ``n`` rows with the highest metric per group. Ties can yield more than ``n`` rows."""
    return _filter_by_rank(
        rows, rank_in_group(group_cols, descending(metric)), n, rank_col
    )


def bottom_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the ``n`` rows with the lowest metric per group. Ties can yield more than ``n`` rows."""
    return _filter_by_rank(
        rows, rank_in_group(group_cols, ascending(metric)), n, rank_col
    )


def extremes_per_group(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the highest and lowest aggregated rows per group, once each, with their descending rank."""
    ranked_df = summary_df.withColumns(
        {
            rank_col: rank_in_group(group_cols, descending(metric)).cast("bigint"),
            "_from_bottom": rank_in_group(group_cols, ascending(metric)),
        }
    )
    return ranked_df.filter((col(rank_col) == 1) | (col("_from_bottom") == 1)).drop(
        "_from_bottom"
    )


def get_extreme_rows(
    rows: DataFrame, group_cols: Sequence[str], metric: str, n: int
) -> DataFrame:
    """Return the top ``n`` (``is_highest``) and bottom ``n`` (``is_lowest``) rows per group, including ties.

    Intended for unaggregated data, where a group or a tie can be very large, so the rows are never sorted.
    Inexpensive bounds prune most rows, and the remaining candidates are ranked by cumulative value counts.
    Rows with a null metric are excluded.
    """
    value = col(metric)
    rows = rows.filter(value.isNotNull())
    bounded_df = join_lookup(
        rows,
        _compute_pruning_bounds(rows, group_cols, metric, n),
        group_cols,
        "frequency",
    )
    is_within_bounds = coalesce(
        (value > col("_low")) & (value < col("_high")), lit(False)
    )
    candidates_df = checkpoint(
        bounded_df.filter(~is_within_bounds).select(*rows.columns)
    )

    counts = cumulative_counts(candidates_df, group_cols, metric)
    flags = alias_columns(is_highest=col("above") < n, is_lowest=col("below") < n)
    extremes_df = counts.rows.select(*group_cols, metric, "frequency", *flags).filter(
        "is_highest OR is_lowest"
    )
    return join_lookup(
        candidates_df, counts.reshaped(extremes_df), [*group_cols, metric], "frequency"
    )


def top_k(
    rows: DataFrame, metric: str, k: int, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the ``k`` rows with the highest metric. Each task emits only its local top ``k``."""
    return rows.orderBy(*descending(metric), *ascending(*tie_break_cols)).limit(k)


def get_max_rows(
    summary_df: DataFrame,
    metric: str,
    group_cols: Sequence[str] = (),
    tolerance: float = 0,
) -> DataFrame:
    """Return the rows within ``tolerance`` of the maximum non-null metric, per group or overall."""
    with_max_df = with_group_totals(
        checkpoint(summary_df), group_cols, _peak=F.max(metric)
    )
    return with_max_df.filter(col(metric) >= col("_peak") - tolerance).drop("_peak")


def with_global_rank(
    rows: DataFrame,
    metric: str,
    rank_col: str = "rank",
    *,
    dense: bool = False,
    rank_nulls: bool = True
) -> DataFrame:
    """Add each row's global rank by descending metric.

    Only the distinct values are sorted; their ranks are joined back. A ``dense`` rank leaves no gaps after
    ties. If ``rank_nulls`` is false, a null metric gets a null rank and does not affect other ranks.
    """
    is_ranked = lit(rank_nulls) | col(metric).isNotNull()
    weight = when(is_ranked, lit(1) if dense else col("frequency"))
    prefix_sums = add_exclusive_prefix_sums(
        value_counts(rows, [metric]), [], descending(metric), _higher=weight
    )
    ranks_df = prefix_sums.rows.select(
        metric, "frequency", when(is_ranked, col("_higher") + 1).alias(rank_col)
    )
    return join_lookup(rows, prefix_sums.reshaped(ranks_df), [metric], "frequency")


def with_summary_ranks(summary_df: DataFrame, **metrics: str) -> DataFrame:
    """Add a global rank column for each ``rank_col=metric`` argument. A null metric gets a null rank."""
    measured = checkpoint_and_measure(summary_df)
    ranked_df = measured.rows
    for rank_col, metric in metrics.items():
        if measured.is_small:
            rank_expr = rank_in_group([], [desc_nulls_last(metric)]).cast("bigint")
            ranked_df = ranked_df.withColumn(
                rank_col, when(col(metric).isNotNull(), rank_expr)
            )
        else:
            ranked_df = with_global_rank(ranked_df, metric, rank_col, rank_nulls=False)
    return ranked_df


def _filter_by_rank(
    rows: DataFrame, rank_expr: Column, n: int, rank_col: str
) -> DataFrame:
    # Filter before casting the rank so Spark can apply a per-group limit before the shuffle.
    filtered_df = rows.withColumn(rank_col, rank_expr).filter(col(rank_col) <= n)
    return filtered_df.withColumn(rank_col, col(rank_col).cast("bigint"))


def _compute_pruning_bounds(
    rows: DataFrame, group_cols: Sequence[str], metric: str, n: int
) -> Measured:
    """Compute per-group bounds with at least ``n`` rows <= ``_low`` and at least ``n`` rows >= ``_high``.

    Values are hashed into a few buckets. At least n rows, and usually not many more, are at or above the
    nth highest bucket maximum. The bounds are null if the group has too few values.
    """
    bucket = pmod(F.hash(metric), lit(3 * n))
    buckets_df = rows.groupBy(*group_cols, bucket).agg(
        *alias_columns(rows=count("*"), low=F.min(metric), high=F.max(metric))
    )
    bounds = alias_columns(
        frequency=F.sum("rows"),
        _low=get(sort_array(collect_list("low")), n - 1),
        _high=get(sort_array(collect_list("high"), asc=False), n - 1),
    )
    return checkpoint_and_measure(buckets_df.groupBy(*group_cols).agg(*bounds))
