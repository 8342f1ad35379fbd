"""Query entry points that run the order analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermark.orders import (
    estimates,
    forecast,
    history,
    insights,
    models,
    quality,
    reports,
)
from ledgermark.sources.tables import read_table


def wholesale_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale net revenue per product line, month and warehouse."""
    return reports.wholesale_monthly_revenue(
        read_table(spark, data_dir, "order_ledger")
    )


def warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue of each warehouse, highest first."""
    return reports.warehouse_revenue(read_table(spark, data_dir, "order_ledger"))


def top_lines_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three product lines by net revenue per warehouse, including ties."""
    return reports.top_lines_by_warehouse(read_table(spark, data_dir, "order_ledger"))


def worst_lines_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line with the lowest net revenue per warehouse, including ties."""
    return reports.worst_lines_by_warehouse(read_table(spark, data_dir, "order_ledger"))


def product_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and net revenue per product line, highest revenue first."""
    return reports.product_line_revenue(read_table(spark, data_dir, "order_ledger"))


def quantity_extremes_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's most and least ordered product lines, with their mean price."""
    return reports.quantity_extremes_by_warehouse(
        read_table(spark, data_dir, "order_ledger")
    )


def most_ordered_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line with the highest total quantity."""
    return reports.most_ordered_line(read_table(spark, data_dir, "order_ledger"))


def client_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per warehouse and client type."""
    return reports.client_distribution(read_table(spark, data_dir, "order_ledger"))


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per client type, payment method and fee rate."""
    return reports.payment_distribution(read_table(spark, data_dir, "order_ledger"))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month net revenue per warehouse and product line."""
    return reports.monthly_revenue_trend(read_table(spark, data_dir, "order_ledger"))


def peak_wholesale_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-revenue row of the wholesale report."""
    return insights.peak_wholesale_cell(read_table(spark, data_dir, "order_ledger"))


def best_worst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of the best- to the worst-performing product line or warehouse."""
    return insights.best_worst_ratio(read_table(spark, data_dir, "order_ledger"))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client mix per warehouse and payment mix per client type."""
    return insights.category_share(read_table(spark, data_dir, "order_ledger"))


def fees_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee breakdown by payment method."""
    return insights.fees_by_payment(read_table(spark, data_dir, "order_ledger"))


def revenue_after_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue with fees applied as rates, compared with standard net revenue."""
    return insights.revenue_after_fee_rates(read_table(spark, data_dir, "order_ledger"))


def volume_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's rank by quantity compared with its rank by net revenue."""
    return insights.volume_vs_revenue(read_table(spark, data_dir, "order_ledger"))


def rank_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency of each product line's monthly wholesale revenue rank within its warehouse."""
    return insights.rank_consistency(read_table(spark, data_dir, "order_ledger"))


def classify_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend class per warehouse and product line: rising, falling, rebounding or fading."""
    return insights.classify_trend(read_table(spark, data_dir, "order_ledger"))


def largest_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line with the largest gain per warehouse and month."""
    return insights.largest_mover(read_table(spark, data_dir, "order_ledger"))


def line_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand index showing where each product line sells above or below its overall share."""
    return insights.line_demand_index(read_table(spark, data_dir, "order_ledger"))


def extreme_orders_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three largest and three smallest orders per warehouse, including ties."""
    return insights.extreme_orders_by_warehouse(
        read_table(spark, data_dir, "order_ledger")
    )


def order_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rank of each ledger order by value."""
    return insights.order_value_rank(read_table(spark, data_dir, "order_ledger"))


def warehouse_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses by descending net revenue, with their cumulative share and ABC class."""
    return insights.warehouse_revenue_concentration(
        read_table(spark, data_dir, "order_ledger")
    )


def calendar_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue over several years, compared with the previous calendar month."""
    return history.calendar_revenue_trend(read_table(spark, data_dir, "order_history"))


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue compared with the same month of the previous year."""
    return history.year_over_year_revenue(read_table(spark, data_dir, "order_history"))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a warehouse had no sales for one of its product lines."""
    return history.missing_periods(read_table(spark, data_dir, "order_history"))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's demand by month of the year, relative to its monthly average."""
    return history.seasonal_index(read_table(spark, data_dir, "order_history"))


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing 28-day net revenue per warehouse and product line."""
    return history.rolling_daily_revenue(read_table(spark, data_dir, "order_history"))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue changes, decomposed into volume and price effects."""
    return history.revenue_change_drivers(read_table(spark, data_dir, "order_history"))


def order_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with an out-of-range date, an unknown label, or an incorrect fee or total."""
    return quality.order_rule_audit(read_table(spark, data_dir, "order_ledger"))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, range and most common value of every ledger column."""
    return quality.order_column_profile(read_table(spark, data_dir, "order_ledger"))


def order_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that split report rows because they differ only in case, spaces or Unicode form."""
    return quality.order_label_variants(read_table(spark, data_dir, "order_ledger"))


def order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and duplicate order numbers across the delivered files."""
    return quality.order_key_violations(read_table(spark, data_dir, "order_csv_lines"))


def feed_ledger_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that each correction in the feed would make to the ledger."""
    ledger, feed = (
        read_table(spark, data_dir, name) for name in ("order_ledger", "order_feed")
    )
    return quality.feed_ledger_differences(ledger, feed)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order value percentiles per warehouse and client type."""
    return estimates.approx_order_value_quantiles(
        read_table(spark, data_dir, "order_ledger")
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct orders in the feed, per warehouse and month and in total."""
    return estimates.approx_distinct_orders(read_table(spark, data_dir, "order_feed"))


def approx_busiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse and product line pairs with at least 0.5% of all orders."""
    return estimates.approx_busiest_series(read_table(spark, data_dir, "order_ledger"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity of order quantity per product line and client type."""
    return models.price_elasticity(read_table(spark, data_dir, "order_ledger"))


def warehouse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses clustered into four segments by product line mix."""
    return models.warehouse_segments(read_table(spark, data_dir, "order_ledger"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual monthly net revenue for the last quarter of 2020."""
    return forecast.revenue_forecast(read_table(spark, data_dir, "order_history"))
