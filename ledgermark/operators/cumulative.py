"""Cumulative sums over groups of any size, used for global ranks and exact quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
)

from ledgermark.functions.columns import ColumnOrName
from ledgermark.operators.joins import join_on, with_group_totals
from ledgermark.operators.sizing import Measured, checkpoint_and_measure
from ledgermark.sources.scratch import checkpoint


def value_counts(rows: DataFrame, columns: Sequence[str]) -> Measured:
    """Return one row per distinct combination of ``columns``, with its row count in ``frequency``."""
    return checkpoint_and_measure(
        rows.groupBy(*columns).agg(count("*").alias("frequency"))
    )


def add_exclusive_prefix_sums(
    table: Measured,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **weights: Column,
) -> Measured:
    """Add one column per keyword argument, holding the sum of that weight over the preceding rows in the group.

    ``order_cols`` must uniquely identify the rows within a group. Small tables use a single window. Large tables are
    range-partitioned: each partition is summed independently and then offset by the totals of the preceding
    partitions, so a group can be far larger than one task could handle.
    """
    if table.is_small:
        prefix_sums = {
            name: _exclusive_prefix_sum(weight, group_cols, order_cols)
            for name, weight in weights.items()
        }
        return table.reshaped(table.rows.withColumns(prefix_sums))

    # Spark samples the range boundaries, so checkpoint to ensure that both branches below see the same partitions.
    partitioned = checkpoint(
        table.rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    range_totals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    offsets = range_totals.select(
        *range_keys,
        *[
            _exclusive_prefix_sum(name, group_cols, ["_range"]).alias(f"_{name}")
            for name in weights
        ],
    )
    local_sums = partitioned.withColumns(
        {
            name: _exclusive_prefix_sum(weight, range_keys, order_cols)
            for name, weight in weights.items()
        }
    )
    global_sums = join_on(local_sums, offsets, range_keys).select(
        *table.rows.columns,
        *[(col(name) + col(f"_{name}")).alias(name) for name in weights],
    )
    return table.reshaped(checkpoint(global_sums))


def cumulative_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> Measured:
    """Compute the cumulative distribution of ``value_col`` within each group.

    Returns one row per group and distinct value. ``frequency``, ``below`` and ``above`` count the rows with an equal,
    lower and higher value, and add up to ``group_size``. Null gets its own row but is excluded from the other counts.
    """
    non_null_frequency = when(col(value_col).isNotNull(), col("frequency"))
    counts = add_exclusive_prefix_sums(
        value_counts(rows, [*group_cols, value_col]),
        group_cols,
        [value_col],
        below=non_null_frequency,
    )
    if counts.is_small:
        with_group_size = counts.rows.withColumn(
            "group_size",
            F.sum(non_null_frequency).over(Window.partitionBy(*group_cols)),
        )
    else:
        with_group_size = with_group_totals(
            counts.rows, group_cols, group_size=F.sum(non_null_frequency)
        )
    return counts.reshaped(
        with_group_size.withColumn("above", expr("group_size - below - frequency"))
    )


def _exclusive_prefix_sum(
    weight: ColumnOrName, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(preceding_window), lit(0))
