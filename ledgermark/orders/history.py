"""Multi-year order trends. Unlike the standard reports, these distinguish the same month in different years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lag,
    lit,
    pmod,
    posexplode,
    struct,
    unix_date,
    when,
    year,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.dates import month_index
from ledgermark.functions.money import MONEY_TYPE, FeeMode, divide_to_cents, money_sum
from ledgermark.functions.numbers import safe_divide
from ledgermark.operators.joins import with_group_totals
from ledgermark.operators.trends import with_calendar_change, find_missing_months
from ledgermark.orders.revenue import SERIES_KEYS, aggregate_monthly_revenue
from ledgermark.sources.scratch import checkpoint


def calendar_revenue_trend(
    orders: DataFrame, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Compute each series' month-over-month change in net revenue; null if the previous month is missing."""
    trend_df = with_calendar_change(
        aggregate_monthly_revenue(orders, fee_mode),
        SERIES_KEYS,
        "month_start",
        "net_revenue",
        1,
    )
    return trend_df.withColumnsRenamed(
        {"previous": "prev_revenue", "change": "change_trend"}
    )


def year_over_year_revenue(
    orders: DataFrame, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Compute each series' year-over-year change in monthly net revenue. Growth is null unless the base is positive."""
    trend_df = with_calendar_change(
        aggregate_monthly_revenue(orders, fee_mode),
        SERIES_KEYS,
        "month_start",
        "net_revenue",
        12,
    )
    trend_df = trend_df.withColumn(
        "growth", when(col("previous") > 0, safe_divide("change", "previous"))
    )
    return trend_df.withColumnsRenamed(
        {"previous": "prior_year_revenue", "change": "revenue_change"}
    )


def missing_periods(orders: DataFrame) -> DataFrame:
    """Return the months in the table's date range in which a warehouse had no orders for a product line it sells."""
    return find_missing_months(orders, SERIES_KEYS, "order_date")


def seasonal_index(orders: DataFrame) -> DataFrame:
    """Compute each product line's mean units per month of the year and their ratio to its overall monthly mean.

    Means cover all months in the table's date range, so a month without orders counts as zero.
    """
    valid_df = orders.filter(
        col("order_date").isNotNull() & col("quantity").isNotNull()
    )
    monthly_df = valid_df.groupBy(
        "product_line", month_index("order_date").alias("month")
    ).agg(F.sum("quantity").alias("units"))
    monthly_df = with_group_totals(
        checkpoint(monthly_df), [], first=F.min("month"), last=F.max("month")
    )
    season = pmod("month", lit(12))
    units_by_season = [
        F.sum(when(season == index, col("units")).otherwise(0)) for index in range(12)
    ]
    line_totals_df = monthly_df.groupBy("product_line", "first", "last").agg(
        *alias_columns(all_units=F.sum("units"), by_season=array(*units_by_season))
    )
    first_month, last_month, season = col("first"), col("last"), col("season")
    year_count = floor((last_month - season) / 12) - floor(
        (first_month - 1 - season) / 12
    )
    seasons_df = line_totals_df.select(
        "*", posexplode("by_season").alias("season", "units")
    ).filter(year_count > 0)
    return seasons_df.select(
        "product_line",
        *alias_columns(
            month_number=season + 1,
            years=year_count,
            avg_units=safe_divide("units", year_count),
            seasonal_index=safe_divide(
                safe_divide("units", year_count),
                safe_divide("all_units", last_month - first_month + 1),
            ),
        ),
    )


def rolling_daily_revenue(orders: DataFrame, days: int = 28) -> DataFrame:
    """Compute each series' daily order count and net revenue, with rolling sums over ``days`` calendar days."""
    daily_df = (
        orders.filter(col("order_date").isNotNull())
        .groupBy(*SERIES_KEYS, "order_date")
        .agg(
            *alias_columns(
                order_count=count("*"),
                gross=money_sum("total"),
                fees=money_sum("payment_fee"),
            )
        )
    )
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_df.select(
        *SERIES_KEYS,
        "order_date",
        "order_count",
        (col("gross") - col("fees")).cast(MONEY_TYPE).alias("net_revenue"),
        F.sum("order_count").over(rolling_window).alias(f"order_count_{days}d"),
        (F.sum("gross").over(rolling_window) - F.sum("fees").over(rolling_window))
        .cast(MONEY_TYPE)
        .alias(f"net_revenue_{days}d"),
    )


def revenue_change_drivers(orders: DataFrame) -> DataFrame:
    """Decompose each series' yearly change in gross revenue into a volume effect and a price effect.

    The volume effect is the change in units at the prior year's mean price, and the price effect is the
    remainder. Both years must have positive units.
    """
    yearly_df = (
        orders.dropna(subset=["order_date", "quantity", "total"])
        .groupBy(*SERIES_KEYS, year("order_date").alias("order_year"))
        .agg(
            *alias_columns(
                units=F.sum("quantity"),
                gross_revenue=money_sum("total").cast(MONEY_TYPE),
            )
        )
        .filter(col("units") > 0)
    )
    year_window = Window.partitionBy(*SERIES_KEYS).orderBy("order_year")
    lagged_df = yearly_df.withColumn(
        "prior", lag(struct("order_year", "units", "gross_revenue")).over(year_window)
    )
    prior = col("prior")
    change = (col("gross_revenue") - prior.gross_revenue).cast(MONEY_TYPE)
    volume_effect = divide_to_cents(
        (col("units") - prior.units) * prior.gross_revenue, prior.units
    )
    return lagged_df.filter(prior.order_year == col("order_year") - 1).select(
        *yearly_df.columns,
        *alias_columns(
            revenue_change=change,
            volume_effect=volume_effect,
            price_effect=(change - volume_effect).cast(MONEY_TYPE),
        ),
    )
