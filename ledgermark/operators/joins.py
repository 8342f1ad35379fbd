"""Null-safe equi-joins with handling for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.sizing import Measured, checkpoint_and_measure

# A key is hot if it accounts for more than 1/HOT_KEY_SHARE of the rows, which also bounds the number of hot keys.
HOT_KEY_SHARE = 100_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality. Keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    frequency: str,
    how: str = "inner",
) -> DataFrame:
    """Join a per-key lookup table back to the rows that it was aggregated from.

    ``frequency`` names the lookup column with each key's row count; it is dropped from the result. A small
    lookup is broadcast to avoid a shuffle. For a large lookup, only the hot keys are broadcast; the
    remaining rows use a shuffle join, which is not skewed because none of their keys is frequent. ``how``
    is ``"inner"`` or ``"left"``.
    """
    if lookup.is_small:
        return join_on(rows, lookup.join_side, keys, how).drop(frequency)
    total_count = lookup.rows.agg(F.sum(frequency)).scalar()
    hot_keys_df = checkpoint_and_measure(
        lookup.rows.filter(col(frequency) > total_count / HOT_KEY_SHARE)
    ).join_side
    cold_joined_df = join_on(
        join_on(rows, hot_keys_df, keys, "left_anti"), lookup.join_side, keys, how
    )
    return join_on(rows, hot_keys_df, keys).unionByName(cold_joined_df).drop(frequency)


def with_group_totals(
    summary_df: DataFrame, group_cols: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add per-group aggregates to every row of a summary, or global aggregates if ``group_cols`` is empty.

    Unlike a window, this never moves a whole group into one task. It scans the summary more than once.
    """
    if not group_cols:
        return summary_df.withColumns(
            {
                name: summary_df.agg(agg_expr).scalar()
                for name, agg_expr in agg_exprs.items()
            }
        )
    return join_on(
        summary_df,
        summary_df.groupBy(*group_cols).agg(*alias_columns(**agg_exprs)),
        group_cols,
    )
