"""Revenue aggregations shared by the order analyses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when
from pyspark.sql.types import DecimalType

from ledgermark.functions.columns import ColumnOrName, alias_columns
from ledgermark.functions.dates import month_start
from ledgermark.functions.labels import label_values
from ledgermark.functions.money import FeeMode, mean_decimal, money_sum, net_revenue

# A series is the sales of one product line at one warehouse.
SERIES_KEYS = ("warehouse", "product_line")


@dataclass(frozen=True)
class ReportMonths:
    """Month labels for a reporting period, keyed by month number. Other months and nulls default to ``rest``."""

    labels: Mapping[int, str]
    rest: str


SUMMER_MONTHS = ReportMonths({6: "June", 7: "July"}, rest="August")


def aggregate_revenue(
    orders: DataFrame, *keys: ColumnOrName, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Aggregate ``net_revenue`` by the given keys."""
    return orders.groupBy(*keys).agg(
        net_revenue(fee_mode=fee_mode).alias("net_revenue")
    )


def with_month_start(orders: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the order's month."""
    return orders.withColumn("month_start", month_start("order_date"))


def aggregate_monthly_revenue(
    orders: DataFrame, fee_mode: FeeMode = "subtract"
) -> DataFrame:
    """Aggregate ``net_revenue`` by series and calendar month, excluding orders with a null date."""
    dated_orders = with_month_start(orders.filter(col("order_date").isNotNull()))
    return aggregate_revenue(
        dated_orders, *SERIES_KEYS, "month_start", fee_mode=fee_mode
    )


def preaggregate_orders(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders over two grouping sets in a single scan.

    Use ``select_series_sums`` or ``select_payment_counts`` to extract one grouping set.
    """
    series_keys = ["client_type", *SERIES_KEYS, "month_start"]
    payment_keys = ["client_type", "payment", "fee_rate"]
    keyed_orders = with_month_start(orders).withColumn("fee_rate", col("payment_fee"))
    return keyed_orders.groupingSets(
        [series_keys, payment_keys], *series_keys, "payment", "fee_rate"
    ).agg(
        *alias_columns(
            quantity=F.sum("quantity"),
            unit_price=mean_unit_price(orders),
            total=money_sum("total"),
            payment_fee=money_sum("payment_fee"),
            _order_count=count("*"),
            _price_sum=money_sum("unit_price"),
            _price_count=count("unit_price"),
            _is_by_payment=grouping("payment") == 0,
        )
    )


def select_series_sums(aggregates: DataFrame) -> DataFrame:
    """Select one row per series, client type and month from the output of ``preaggregate_orders``.

    Summing these rows gives the same result as summing the raw orders.
    """
    return (
        aggregates.filter("NOT _is_by_payment")
        .drop("payment", "fee_rate")
        .withColumnRenamed("month_start", "order_date")
    )


def select_payment_counts(aggregates: DataFrame) -> DataFrame:
    """Select one pre-aggregated row per client type, payment method and fee rate, for use with ``count_orders``."""
    fee_rate = col("fee_rate").alias("payment_fee")
    return aggregates.filter("_is_by_payment").select(
        "client_type", "payment", fee_rate, "_order_count"
    )


def count_orders(orders: DataFrame, key: str) -> Column:
    """Count a group's raw or pre-aggregated orders where the grouping column ``key`` is not null."""
    if "_order_count" not in orders.columns:
        return count(key)
    return coalesce(F.sum(when(col(key).isNotNull(), col("_order_count"))), lit(0))


def mean_unit_price(orders: DataFrame) -> Column:
    """Return the unweighted mean unit price of a group's raw or pre-aggregated orders, rounded once to cents."""
    price_type = orders.schema["unit_price"].dataType
    mean = (
        mean_decimal("_price_sum", "_price_count")
        if "_price_sum" in orders.columns
        else mean_decimal("unit_price")
    )
    return mean.cast(
        DecimalType(price_type.precision + max(2 - price_type.scale, 0), 2)
    )


def client_orders(
    orders: DataFrame,
    client_type: str = "Wholesale",
    months: ReportMonths = SUMMER_MONTHS,
) -> DataFrame:
    """Filter orders to one client type and add the reporting ``month`` label."""
    month = label_values(F.month("order_date"), months.labels, months.rest)
    return orders.filter(col("client_type") == client_type).withColumn("month", month)
