"""Comparisons and subtotals over grouped rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, min_by, struct

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.numbers import safe_divide
from ledgermark.operators.joins import with_group_totals


def get_best_and_worst(
    summary_df: DataFrame, group_cols: Sequence[str], item_col: str, metric: str
) -> DataFrame:
    """Return each group's best and worst item, their values and the ``ratio`` between them.

    Items with a null metric are excluded. Ties for best or worst are broken by ascending name, nulls last.
    """
    name, value = col(item_col), col(metric)
    return (
        summary_df.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                best_item=min_by(name, struct(-value, name.isNull(), name)),
                best_value=F.max(value),
                worst_item=min_by(name, struct(value, name.isNull(), name)),
                worst_value=F.min(value),
                ratio=safe_divide(F.max(value), F.min(value)),
            )
        )
    )


def category_share(
    rows: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute each category's ``row_count`` and share of its group and of all rows, flagging the largest.

    Rows with a null category are excluded. ``scope`` columns partition the data into independent breakdowns.
    """
    row_count = col("row_count")
    group_window = Window.partitionBy(*scope, *group_cols)
    grouped = rows.filter(col(category_col).isNotNull()).groupBy(
        *scope, *group_cols, category_col
    )
    counts_df = with_group_totals(
        grouped.agg(count("*").alias("row_count")), scope, _all_rows=F.sum(row_count)
    )
    return counts_df.withColumns(
        {
            "share_of_group": safe_divide(
                row_count, F.sum(row_count).over(group_window)
            ),
            "share_of_all": safe_divide(row_count, "_all_rows"),
            "is_largest": row_count == F.max(row_count).over(group_window),
        }
    ).drop("_all_rows")


def cube(rows: DataFrame, dimensions: Sequence[str], **measures: Column) -> DataFrame:
    """Compute additive aggregates for every subset of the dimensions.

    ``totalled_over`` is the grouping ID, which distinguishes a subtotal from a null value. It has one bit
    set per rolled-up dimension, with the first dimension as the most significant bit. Rows are
    pre-aggregated at the finest grain, so only that aggregate is expanded for each grouping set.
    """
    pre_aggregated_df = rows.groupBy(*dimensions).agg(*alias_columns(**measures))
    subtotals_df = pre_aggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled_over"),
        *[F.sum(name).alias(name) for name in measures]
    )
    return subtotals_df.select("totalled_over", *dimensions, *measures)


def find_frequent_groups(
    rows: DataFrame, group_cols: Sequence[str], one_in: int
) -> DataFrame:
    """Return the groups that contain at least ``1 / one_in`` of all rows, with their ``row_count``."""
    counts_df = rows.groupBy(*group_cols).agg(count("*").alias("row_count"))
    with_total_df = with_group_totals(counts_df, [], _all_rows=F.sum("row_count"))
    return with_total_df.filter(col("row_count") * one_in >= col("_all_rows")).drop(
        "_all_rows"
    )
