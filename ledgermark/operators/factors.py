"""Bivariate statistics between an outcome and each of several factors.

NaN and infinite values are treated as null throughout, and rows with a null outcome are excluded.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    get,
    greatest,
    lit,
    sqrt,
    stack,
    struct,
    var_pop,
    var_samp,
    when,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.labels import case_when
from ledgermark.functions.numbers import (
    finite_or_null,
    format_as_integer,
    is_finite,
    safe_divide,
    round_down,
)
from ledgermark.operators.joins import with_group_totals
from ledgermark.operators.ranking import get_max_rows
from ledgermark.sources.scratch import checkpoint

# Means and shares within this tolerance are tied: they differ only because of summation order.
TIE_TOLERANCE = 1e-9

# Correlations below this are floating-point noise and are treated as zero.
_ZERO_CORRELATION_TOLERANCE = 1e-14

# Squaring a value whose binary exponent exceeds this magnitude could overflow or underflow.
_MAX_SAFE_EXPONENT = 300


def unpivot_factors(
    rows: DataFrame, level_exprs: Sequence[Column], *passthrough_cols: str
) -> DataFrame:
    """Unpivot ``level_exprs`` into ``factor`` (the index) and ``level`` (the value), keeping ``passthrough_cols``.

    Grouping by index is much faster than by name; ``lookup_factor_name`` restores the name afterwards.
    """
    stack_args = [
        arg for index, level in enumerate(level_exprs) for arg in (lit(index), level)
    ]
    return rows.select(
        stack(lit(len(level_exprs)), *stack_args).alias("factor", "level"),
        *passthrough_cols,
    )


def lookup_factor_name(factors: Sequence[str]) -> Column:
    """Map the index in the ``factor`` column to its factor name."""
    return get(lit(list(factors)), "factor")


def compute_level_statistics(
    rows: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Compute the outcome's ``size``, ``mean``, sample ``variance``, ``lowest`` and ``highest`` per factor and level.

    Strings are used as is and numbers are rounded down; null is a separate level. Numbers are formatted
    as strings only after aggregation, and Spark prunes any statistics that the caller does not use.
    """
    dtypes = dict(rows.dtypes)
    valid_df = rows.filter(is_finite(outcome))
    agg_exprs = alias_columns(
        size=count("*"),
        mean=avg(outcome),
        variance=var_samp(outcome),
        lowest=F.min(outcome),
        highest=F.max(outcome),
    )
    type_groups = [
        ([name for name in factors if dtypes[name] == "string"], col, col("level")),
        (
            [name for name in factors if dtypes[name] != "string"],
            round_down,
            format_as_integer("level"),
        ),
    ]
    summaries = [
        unpivot_factors(valid_df, [to_level(name) for name in names], outcome)
        .groupBy("factor", "level")
        .agg(*agg_exprs)
        .withColumns({"factor": lookup_factor_name(names), "level": formatted_level})
        for names, to_level, formatted_level in type_groups
        if names
    ]
    return reduce(DataFrame.unionByName, summaries)


def get_best_levels(rows: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Return each factor's non-null levels with the highest ``mean`` outcome, along with their ``size``."""
    levels_df = compute_level_statistics(rows, factors, outcome).filter(
        col("level").isNotNull()
    )
    return get_max_rows(
        levels_df.select("factor", "level", "size", "mean"),
        "mean",
        ["factor"],
        TIE_TOLERANCE,
    )


def compute_explained_variance(
    rows: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Compute the ``share`` of outcome variance explained by each factor (eta squared) and its ``rank``.

    Returns one row per factor, including its ``size`` and number of ``levels``. Share and rank are null
    where the outcome is constant.
    """
    size = col("size")
    mean = col("mean")
    share = col("share")
    levels_df = checkpoint(
        compute_level_statistics(rows, factors, outcome).filter(
            col("level").isNotNull()
        )
    )
    with_overall_df = with_group_totals(
        levels_df, ["factor"], overall=F.sum(size * mean) / F.sum(size)
    )
    ss_between = F.sum(size * (mean - col("overall")) ** 2)
    ss_within = F.sum((size - 1) * coalesce("variance", lit(0.0)))
    factors_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(factors))).alias("factor")
    )
    shares_df = (
        with_overall_df.unionByName(factors_df, allowMissingColumns=True)
        .groupBy("factor")
        .agg(
            *alias_columns(
                size=coalesce(F.sum(size), lit(0)),
                levels=count("level"),
                share=when(
                    F.min("lowest") < F.max("highest"),
                    safe_divide(ss_between, ss_between + ss_within),
                ),
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per factor.
    all_shares_df = shares_df.withColumn(
        "_shares", collect_list(share).over(Window.partitionBy())
    )
    higher_count = F.size(
        F.filter("_shares", lambda other: other - share > TIE_TOLERANCE)
    )
    return all_shares_df.withColumn(
        "rank", when(share.isNotNull(), higher_count + 1).cast("bigint")
    ).drop("_shares")


def aggregate_bivariate_moments(x: Column, y: Column) -> Column:
    """Aggregate the moments that ``with_linear_fit`` needs. x and y must be null on the same rows.

    Constant inputs are detected by their range, since the computed variance of equal values may be nonzero.
    """
    return struct(
        *alias_columns(
            size=count(x),
            x_varies=F.min(x) < F.max(x),
            y_varies=F.min(y) < F.max(y),
            x_reach=greatest(F.max(x), -F.min(x)),
            y_reach=greatest(F.max(y), -F.min(y)),
            x_variance=var_pop(x),
            y_variance=var_pop(y),
            covariance=covar_pop(x, y),
        )
    )


def with_linear_fit(summary_df: DataFrame, moments_col: str) -> DataFrame:
    """Replace an ``aggregate_bivariate_moments`` column with ``size``, least-squares ``slope`` and ``correlation``."""
    moments = col(moments_col)
    stddev_product = sqrt(moments.x_variance) * sqrt(moments.y_variance)
    is_correlated = moments.y_varies & (
        F.abs(moments.covariance) >= stddev_product * _ZERO_CORRELATION_TOLERANCE
    )
    covariance = when(is_correlated, moments.covariance).otherwise(0.0)
    fit_exprs = {
        "size": moments.size,
        "slope": when(moments.x_varies, safe_divide(covariance, moments.x_variance)),
        "correlation": when(
            moments.x_varies & moments.y_varies, safe_divide(covariance, stddev_product)
        ),
    }
    return summary_df.withColumns(fit_exprs).drop(moments_col)


def compute_associations(
    rows: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Regress the outcome on each numeric factor and return the ``slope``, ``correlation`` and ``direction``.

    If the first pass finds values whose squares could overflow or underflow, a second pass rescales them.
    """
    cleaned_df = rows.filter(is_finite(outcome)).withColumns(
        {name: finite_or_null(name) for name in factors}
    )
    pairs = {
        name: (col(name), when(col(name).isNotNull(), col(outcome))) for name in factors
    }
    summary_df = checkpoint(
        cleaned_df.agg(
            *[
                aggregate_bivariate_moments(*pair).alias(name)
                for name, pair in pairs.items()
            ]
        )
    )
    scales = {
        name: (_get_scale_factor(stats.x_reach), _get_scale_factor(stats.y_reach))
        for name, stats in summary_df.first().asDict().items()
    }
    if rescaled := {name: scale for name, scale in scales.items() if scale != (1, 1)}:
        moments = {
            name: aggregate_bivariate_moments(x / scales[name][0], y / scales[name][1])
            for name, (x, y) in pairs.items()
        }
        summary_df = cleaned_df.agg(*alias_columns(**moments))

    fitted_df = with_linear_fit(
        summary_df.unpivot([], None, "factor", "moments"), "moments"
    )
    slope = col("slope")
    for name, (x_scale, y_scale) in rescaled.items():
        fitted_df = fitted_df.withColumn(
            "slope",
            when(col("factor") == name, slope / x_scale * y_scale).otherwise(slope),
        )
    return fitted_df.withColumn(
        "direction",
        case_when([(slope > 0, "positive"), (slope < 0, "negative")], "none"),
    )


def _get_scale_factor(max_abs: float | None) -> float:
    """Return a power of two near ``max_abs`` if it is extreme, otherwise 1. Dividing by a power of two is exact."""
    exponent = math.frexp(max_abs or 1)[1] - 1
    return math.ldexp(1, exponent) if abs(exponent) > _MAX_SAFE_EXPONENT else 1.0
