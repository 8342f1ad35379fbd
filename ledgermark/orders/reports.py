"""The ten standard order reports. Each aggregates the orders once, then ranks and sorts only the summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from ledgermark.functions.columns import ascending, descending, alias_columns
from ledgermark.functions.dates import month_name
from ledgermark.functions.money import FeeMode, net_revenue
from ledgermark.operators.ranking import (
    bottom_n_per_group,
    extremes_per_group,
    top_k,
    top_n_per_group,
)
from ledgermark.operators.trends import with_period_change
from ledgermark.orders.revenue import (
    SERIES_KEYS,
    SUMMER_MONTHS,
    ReportMonths,
    client_orders,
    count_orders,
    mean_unit_price,
    aggregate_revenue,
)


def wholesale_monthly_revenue(
    orders: DataFrame,
    client_type: str = "Wholesale",
    months: ReportMonths = SUMMER_MONTHS,
    fee_mode: FeeMode = "subtract",
) -> DataFrame:
    """Return one client type's net revenue per product line, month label and warehouse. Months sort alphabetically."""
    filtered_orders = client_orders(orders, client_type, months)
    revenue = aggregate_revenue(
        filtered_orders, "product_line", "month", "warehouse", fee_mode=fee_mode
    )
    return revenue.orderBy(ascending("warehouse", "product_line", "month"))


def warehouse_revenue(orders: DataFrame, fee_mode: FeeMode = "subtract") -> DataFrame:
    """Return net revenue per warehouse, highest first."""
    revenue = aggregate_revenue(orders, "warehouse", fee_mode=fee_mode)
    return revenue.orderBy(descending("net_revenue") + ascending("warehouse"))


def top_lines_by_warehouse(
    orders: DataFrame, n: int = 3, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Return the top ``n`` product lines by net revenue per warehouse, including ties."""
    revenue = aggregate_revenue(orders, "product_line", "warehouse", fee_mode=fee_mode)
    return top_n_per_group(revenue, ["warehouse"], "net_revenue", n, "rank_product")


def worst_lines_by_warehouse(
    orders: DataFrame, n: int = 1, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Return the bottom ``n`` product lines by net revenue per warehouse, including ties."""
    revenue = aggregate_revenue(orders, "product_line", "warehouse", fee_mode=fee_mode)
    return bottom_n_per_group(revenue, ["warehouse"], "net_revenue", n).drop("rank")


def product_line_revenue(
    orders: DataFrame, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Return total quantity and net revenue per product line, highest revenue first."""
    line_totals = orders.groupBy("product_line").agg(
        *alias_columns(
            total_quantity=F.sum("quantity"), net_revenue=net_revenue(fee_mode=fee_mode)
        )
    )
    return line_totals.orderBy(descending("net_revenue") + ascending("product_line"))


def quantity_extremes_by_warehouse(orders: DataFrame) -> DataFrame:
    """Return each warehouse's most and least ordered product lines by quantity, with their unweighted mean price.

    ``highest_ranking`` is the descending rank for both, so on the least ordered line it shows how many lines
    the warehouse has.
    """
    line_stats = orders.groupBy(*SERIES_KEYS).agg(
        *alias_columns(
            average_price=mean_unit_price(orders),
            total_quantity_ordered=F.sum("quantity"),
        )
    )
    extremes = extremes_per_group(
        line_stats, ["warehouse"], "total_quantity_ordered", "highest_ranking"
    )
    return extremes.orderBy(
        ascending("warehouse")
        + descending("total_quantity_ordered")
        + ascending("product_line")
    )


def most_ordered_line(orders: DataFrame, k: int = 1) -> DataFrame:
    """Return exactly the top ``k`` product lines by total quantity, breaking ties by name."""
    line_totals = orders.groupBy("product_line").agg(
        F.sum("quantity").alias("total_ordered")
    )
    return top_k(line_totals, "total_ordered", k, ["product_line"])


def client_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per warehouse and client type. A null client type has a count of 0."""
    keys = ("warehouse", "client_type")
    counts = orders.groupBy(*keys).agg(
        count_orders(orders, "client_type").alias("number_of_orders")
    )
    return counts.orderBy(ascending(*keys))


def payment_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per client type, payment method and fee rate. A null payment method has a count of 0."""
    keys = ("client_type", "payment", "payment_fee")
    counts = orders.groupBy(*keys).agg(
        count_orders(orders, "payment").alias("number_of_orders")
    )
    return counts.orderBy(ascending(*keys))


def monthly_revenue_trend(
    orders: DataFrame, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Return net revenue per series and month name, compared with the previous month that has orders.

    The same month in different years is aggregated together, which suits a single reporting period. For longer
    date ranges see ``history.calendar_revenue_trend``.
    """
    revenue = aggregate_revenue(
        orders,
        *SERIES_KEYS,
        month("order_date").alias("month_number"),
        fee_mode=fee_mode,
    )
    trend = with_period_change(revenue, SERIES_KEYS, "month_number", "net_revenue")
    return trend.orderBy(ascending(*SERIES_KEYS, "month_number")).select(
        *SERIES_KEYS,
        month_name("month_number").alias("month"),
        "net_revenue",
        *alias_columns(prev_revenue=col("previous"), change_trend=col("change")),
    )


STANDARD_REPORTS = (
    wholesale_monthly_revenue,
    warehouse_revenue,
    top_lines_by_warehouse,
    worst_lines_by_warehouse,
    product_line_revenue,
    quantity_extremes_by_warehouse,
    most_ordered_line,
    client_distribution,
    payment_distribution,
    monthly_revenue_trend,
)
