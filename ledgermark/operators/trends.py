"""Time series operators.

A series is a ``group_cols`` group with one row per period, so its window partition is bounded by the
number of periods rather than the number of underlying records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lag,
    max_by,
    sequence,
)

from ledgermark.functions.columns import ascending, descending, alias_columns
from ledgermark.functions.dates import month_from_index, month_index
from ledgermark.functions.labels import case_when
from ledgermark.functions.numbers import safe_divide
from ledgermark.operators.joins import with_group_totals
from ledgermark.operators.ranking import rank_in_group, top_n_per_group
from ledgermark.sources.scratch import checkpoint


def with_period_change(
    series_df: DataFrame, group_cols: Sequence[str], period_col: str, metric: str
) -> DataFrame:
    """Add ``previous_period``, ``previous`` and ``change`` relative to the preceding row, even across a gap."""
    period_window = Window.partitionBy(*group_cols).orderBy(*ascending(period_col))
    lagged_df = series_df.withColumns(
        {
            "previous_period": lag(period_col).over(period_window),
            "previous": lag(metric).over(period_window),
        }
    )
    return _with_change(lagged_df, metric)


def with_calendar_change(
    series_df: DataFrame,
    group_cols: Sequence[str],
    month_col: str,
    metric: str,
    lag_months: int,
) -> DataFrame:
    """Add ``previous`` and ``change`` relative to exactly ``lag_months`` earlier; null if that month has no row."""
    lag_window = (
        Window.partitionBy(*group_cols)
        .orderBy(month_index(month_col))
        .rangeBetween(-lag_months, -lag_months)
    )
    lagged_df = series_df.withColumn("previous", first(metric).over(lag_window))
    return _with_change(lagged_df, metric)


def classify_trend(
    series_df: DataFrame, group_cols: Sequence[str], period_col: str, metric: str
) -> DataFrame:
    """Summarize each series as ``periods``, ``pattern``, ``ends_at_peak`` and ``spread``.

    The pattern is the first match among ``single`` (one period), ``rising`` or ``falling`` (strictly
    monotonic), ``rebound`` (ends with an increase after an earlier decrease), ``fading`` (ends with a
    decrease after an earlier increase) and ``mixed``. The spread is the range divided by the mean.
    Periods with a null metric are excluded.
    """
    change = col("change")
    changes_df = with_period_change(
        series_df.filter(col(metric).isNotNull()), group_cols, period_col, metric
    )
    period_count = count("*")
    increase_count = count_if(change > 0)
    decrease_count = count_if(change < 0)
    last_change = max_by(change, period_col)
    patterns = [
        (period_count == 1, "single"),
        (increase_count == period_count - 1, "rising"),
        (decrease_count == period_count - 1, "falling"),
        ((last_change > 0) & (decrease_count > 0), "rebound"),
        ((last_change < 0) & (increase_count > 0), "fading"),
    ]
    return changes_df.groupBy(*group_cols).agg(
        *alias_columns(
            periods=period_count,
            pattern=case_when(patterns, "mixed"),
            ends_at_peak=max_by(metric, period_col) == F.max(metric),
            spread=safe_divide(
                F.max(metric) - F.min(metric), safe_divide(F.sum(metric), period_count)
            ),
        )
    )


def largest_mover(
    series_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    period_col: str,
    metric: str,
) -> DataFrame:
    """Return the items with the largest signed ``change`` per group and period, including ties."""
    changes_df = with_period_change(
        series_df, [*group_cols, item_col], period_col, metric
    ).filter(col("change").isNotNull())
    return top_n_per_group(changes_df, [*group_cols, period_col], "change", 1).drop(
        "rank"
    )


def rank_consistency(
    series_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    period_col: str,
    metric: str,
) -> DataFrame:
    """Rank items within each group and period, then return each item's best, worst and mean rank."""
    rank_expr = rank_in_group([*group_cols, period_col], descending(metric)).cast(
        "bigint"
    )
    ranked_df = series_df.filter(col(metric).isNotNull()).withColumn("rank", rank_expr)
    return ranked_df.groupBy(*group_cols, item_col).agg(
        *alias_columns(
            periods=count("*"),
            best_rank=F.min("rank"),
            worst_rank=F.max("rank"),
            mean_rank=avg("rank"),
        )
    )


def find_missing_months(
    rows: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return the months in the table's date range for which an existing series has no row, as ``month_start``.

    Each series' set of months is subtracted from the full range, which avoids a cross join with a
    calendar table.
    """
    active_months_df = checkpoint(
        rows.select(*group_cols, month_index(date_col).alias("_month")).distinct()
    )
    bounded_df = with_group_totals(
        active_months_df, [], _first=F.min("_month"), _last=F.max("_month")
    )
    all_months = sequence(first("_first"), first("_last"))
    gaps_df = bounded_df.groupBy(*group_cols).agg(
        array_except(all_months, collect_set("_month")).alias("_gaps")
    )
    missing_df = gaps_df.select(*group_cols, explode("_gaps").alias("_month"))
    return missing_df.select(
        *group_cols, month_from_index("_month").alias("month_start")
    )


def _with_change(lagged_df: DataFrame, metric: str) -> DataFrame:
    change = col(metric) - col("previous")
    return lagged_df.withColumn(
        "change", change.cast(lagged_df.schema[metric].dataType)
    )
