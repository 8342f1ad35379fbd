"""Monthly revenue forecast per warehouse and product line.

Most series are too sparse to estimate their own seasonality or trend, so those are pooled::

    forecast = series level x warehouse momentum x product line seasonality x company growth

Months are indexed by ``age``: 1 is the last month before the cut-off and 0 is the first forecast month.
A month's season is its age modulo 12. Orders are aggregated once; all later steps use the monthly aggregate.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.dates import month_index
from ledgermark.functions.money import MONEY_TYPE, net_revenue
from ledgermark.functions.numbers import safe_divide
from ledgermark.operators.joins import join_lookup, with_group_totals
from ledgermark.operators.sizing import Measured, checkpoint_and_measure
from ledgermark.orders.revenue import SERIES_KEYS
from ledgermark.sources.scratch import checkpoint

# Monthly exponential decay factors for seasonality and growth, series level, and warehouse momentum.
# All months contribute, and the weights decay faster than any growth rate allowed below.
_SEASON_MEMORY = 0.96
_LEVEL_MEMORY = 0.95
_MOMENTUM_MEMORY = 0.75

# Order count at which a product line's own seasonality has the same weight as the company-wide seasonality.
_SEASONALITY_PRIOR_WEIGHT = 500

# Down-weight warehouses that opened or closed, since that change would be mistaken for seasonality.
_UNSTABLE_WAREHOUSE_WEIGHT = 0.01

# Bounds that prevent extreme extrapolation from sparse or anomalous history.
_YEARLY_GROWTH_RANGE = (0.7, 1.5)
_LOWEST_SEASON = 0.05

_SEASON_COLUMNS = [f"season_{season}" for season in range(12)]


class _CompanyTrend(NamedTuple):
    """The ages that have orders (at most one entry per calendar month), their sales and the monthly growth factor."""

    ages: np.ndarray
    sales: np.ndarray
    growth: float

    def by_season(self, decay: float, amounts: np.ndarray | float = 1.0) -> list[float]:
        """Sum the per-age amounts for each of the twelve seasons, weighted by ``decay ** age``."""
        return np.bincount(
            self.ages % 12, amounts * decay**self.ages, minlength=12
        ).tolist()


def revenue_forecast(
    orders: DataFrame, cut_off: date = date(2020, 10, 1), months: int = 3
) -> DataFrame:
    """Forecast ``months`` months starting with the month of ``cut_off``, for every series with earlier orders.

    Later orders are only used to populate ``actual_revenue``, which is 0 for months with no revenue.
    """
    age = col("age")
    with_age_df = orders.withColumn(
        "age", month_index(lit(cut_off)) - month_index("order_date")
    ).filter(age > -months)
    revenue = coalesce(net_revenue(), lit(0)).cast(MONEY_TYPE)
    monthly_df = checkpoint(
        with_age_df.groupBy(*SERIES_KEYS, age).agg(
            *alias_columns(revenue=revenue, orders=count("*"))
        )
    )

    line_sales_df = checkpoint(
        _aggregate_stable_warehouse_sales(monthly_df.filter(age > 0))
    )
    trend = _fit_company_trend(line_sales_df)
    series_df = join_lookup(
        _summarize_series(monthly_df, months),
        _compute_seasonal_factors(line_sales_df, trend),
        ["product_line"],
        "frequency",
    )
    forecasts = [
        struct(
            *alias_columns(
                month_start=add_months(lit(cut_off.replace(day=1)), offset),
                actual_revenue=coalesce(col("actuals")[offset], lit(0)).cast(
                    MONEY_TYPE
                ),
                forecast_revenue=col("level")
                * col(_SEASON_COLUMNS[-offset % 12])
                * trend.growth**offset,
            )
        )
        for offset in range(months)
    ]
    return series_df.withColumn("level", _estimate_baseline_revenue(trend)).select(
        *SERIES_KEYS, inline(array(*forecasts))
    )


def _aggregate_stable_warehouse_sales(history_df: DataFrame) -> DataFrame:
    """Aggregate sales and orders per product line and age, down-weighting unstable warehouses.

    A warehouse is stable if it was active in both the first and the last quarter of the history. The history
    starts at the order-weighted median of the warehouses' first months, which is robust to outlier dates.
    """
    age, oldest_age = col("age"), col("oldest")
    age_ranges_df = checkpoint(
        with_group_totals(
            history_df, ["warehouse"], oldest=F.max(age), newest=F.min(age)
        )
    )
    start_age = age_ranges_df.agg(percentile(oldest_age, 0.5, col("orders"))).scalar()
    weight = when((oldest_age > start_age - 3) & (col("newest") <= 3), 1.0).otherwise(
        _UNSTABLE_WAREHOUSE_WEIGHT
    )
    weighted_sums = alias_columns(
        sales=expr("sum(weight * greatest(revenue, 0))"),
        orders=expr("sum(weight * orders)"),
    )
    grouped = age_ranges_df.withColumn("weight", weight).groupBy("product_line", age)
    return grouped.agg(count("*").alias("warehouses"), *weighted_sums)


def _fit_company_trend(line_sales_df: DataFrame) -> _CompanyTrend:
    """Estimate growth as the geometric mean of year-over-year ratios, down-weighting low-volume and older months."""
    sales_by_age = dict(sorted(line_sales_df.groupBy("age").sum("sales").collect()))
    ages = np.array(list(sales_by_age), dtype=int)
    sales = np.array(list(sales_by_age.values()), dtype=float)
    prior_year_sales = np.array(
        [sales_by_age.get(age + 12, 0.0) for age in sales_by_age]
    )
    weights = np.minimum(sales, prior_year_sales) * _SEASON_MEMORY**ages
    valid = weights > 0
    yearly_growth = (
        np.exp(
            np.average(
                np.log(sales[valid] / prior_year_sales[valid]), weights=weights[valid]
            )
        )
        if valid.any()
        else 1
    )
    return _CompanyTrend(
        ages, sales, float(np.clip(yearly_growth, *_YEARLY_GROWTH_RANGE)) ** (1 / 12)
    )


def _compute_seasonal_factors(
    line_sales_df: DataFrame, trend: _CompanyTrend
) -> Measured:
    """Compute twelve seasonal factors per product line, shrunk towards the company's. Unobserved seasons get 1."""
    age = col("age")
    adjusted_decay = _SEASON_MEMORY * trend.growth
    month_weights = trend.by_season(_SEASON_MEMORY)
    company_sales = trend.by_season(adjusted_decay, trend.sales)
    detrended_sales = col("sales") * F.pow(lit(adjusted_decay), age)
    line_weight = F.sum("orders") / (F.sum("orders") + _SEASONALITY_PRIOR_WEIGHT)
    factors = dict.fromkeys(_SEASON_COLUMNS, lit(1.0))
    for season in (
        season
        for season in range(12)
        if month_weights[season] and company_sales[season]
    ):
        share_of_months = month_weights[season] / sum(month_weights)
        pooled_factor = company_sales[season] / sum(company_sales) / share_of_months
        line_factor = (
            safe_divide(
                F.sum(when(age % 12 == season, detrended_sales).otherwise(0.0)),
                F.sum(detrended_sales),
            )
            / share_of_months
        )
        blended_factor = pooled_factor + coalesce(
            line_weight * (line_factor - pooled_factor), lit(0.0)
        )
        factors[_SEASON_COLUMNS[season]] = greatest(blended_factor, lit(_LOWEST_SEASON))
    return checkpoint_and_measure(
        line_sales_df.groupBy("product_line").agg(
            *alias_columns(frequency=F.max("warehouses"), **factors)
        )
    )


def _summarize_series(monthly_df: DataFrame, months: int) -> DataFrame:
    """Compute exponentially weighted totals and forecast-period ``actuals`` for each series with history."""
    age = col("age")

    def decayed_sum(amount_col: str, decay: float) -> Column:
        return F.sum(when(age > 0, col(amount_col) * F.pow(lit(decay), age)))

    aggregates = alias_columns(
        past_revenue=decayed_sum("revenue", _LEVEL_MEMORY),
        past_orders=decayed_sum("orders", _LEVEL_MEMORY),
        recent_orders=decayed_sum("orders", _MOMENTUM_MEMORY),
        actuals=array(
            *[F.max(when(age == -offset, col("revenue"))) for offset in range(months)]
        ),
    )
    return (
        monthly_df.groupBy(*SERIES_KEYS)
        .agg(*aggregates)
        .filter(col("past_orders").isNotNull())
    )


def _estimate_baseline_revenue(trend: _CompanyTrend) -> Column:
    """Estimate a series' seasonally adjusted revenue at the cut-off, scaled by its warehouse's momentum."""

    def normalizer(decay: float) -> Column:
        """Return the expected exponentially weighted sum for a series with a level of 1."""
        weights = trend.by_season(decay / trend.growth)
        return expr(
            " + ".join(
                f"{name} * {weight!r}D"
                for name, weight in zip(_SEASON_COLUMNS, weights, strict=True)
            )
        )

    # Momentum uses order counts, which are less volatile than revenue and never negative.
    warehouse_window = Window.partitionBy("warehouse")
    expected_orders = safe_divide(
        "past_orders", normalizer(_LEVEL_MEMORY)
    ) * normalizer(_MOMENTUM_MEMORY)
    momentum = safe_divide(
        F.sum("recent_orders").over(warehouse_window),
        F.sum(expected_orders).over(warehouse_window),
    )
    return greatest(
        safe_divide("past_revenue", normalizer(_LEVEL_MEMORY)) * momentum, lit(0.0)
    )
