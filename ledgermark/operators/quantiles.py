"""Exact order statistics, computed from value counts so that no group is ever held in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.cumulative import cumulative_counts
from ledgermark.operators.joins import join_lookup


def compute_mean_and_median(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``size``, ``mean`` and exact ``median`` of each group's non-null values."""
    counts_df = _compute_cumulative_distribution(rows, group_cols, value_col)
    count_below = col("below")
    frequency = col("frequency")
    group_size = col("group_size")
    middle_value = when(
        (2 * count_below <= group_size) & (2 * (count_below + frequency) >= group_size),
        col(value_col),
    )
    return counts_df.groupBy(*group_cols).agg(
        *alias_columns(
            size=F.sum(frequency),
            mean=F.sum(col(value_col) * frequency) / F.sum(frequency),
            median=F.min(middle_value) / 2 + F.max(middle_value) / 2,
        )
    )


def compute_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute each group's ``size`` and one nearest-rank percentile column per keyword argument."""
    counts_df = _compute_cumulative_distribution(rows, group_cols, value_col)
    scaled_cumulative_count = (col("below") + col("frequency")) * 100
    group_size = col("group_size")
    quantiles = {
        name: F.min(
            when(scaled_cumulative_count >= group_size * percent, col(value_col))
        )
        for name, percent in percentiles.items()
    }
    return counts_df.groupBy(*group_cols).agg(
        *alias_columns(size=F.sum("frequency"), **quantiles)
    )


def with_group_percentile(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the percentage of the group's non-null values at or below the row's value, or null if that value is null."""
    counts = cumulative_counts(rows, group_cols, value_col)
    percentile_rank = 100.0 * (col("below") + col("frequency")) / col("group_size")
    lookup_df = counts.rows.select(
        *group_cols,
        value_col,
        "frequency",
        when(col(value_col).isNotNull(), percentile_rank).alias(output_col)
    )
    return join_lookup(
        rows, counts.reshaped(lookup_df), [*group_cols, value_col], "frequency"
    )


def get_top_percent_threshold(rows: DataFrame, value_col: str, percent: int) -> Column:
    """Return a scalar subquery for the lowest value exceeded by fewer than ``percent`` percent of non-null values."""
    counts_df = _compute_cumulative_distribution(rows, [], value_col)
    return (
        counts_df.filter(col("above") * 100 < col("group_size") * percent)
        .agg(F.min(value_col))
        .scalar()
    )


def _compute_cumulative_distribution(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    return cumulative_counts(
        rows.filter(col(value_col).isNotNull()), group_cols, value_col
    ).rows
