"""Approximate metrics computed from mergeable sketches whose size does not grow with group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.dates import month_start, to_utc_date
from ledgermark.functions.labels import label_values
from ledgermark.operators.summaries import find_frequent_groups
from ledgermark.orders.revenue import SERIES_KEYS

# The sketch's rank error is 1 / accuracy of a group's order count. Rounding ranks can add up to the same amount.
_QUANTILE_ACCURACY = 2000

# 2^15 registers give a standard error of 0.6%, so even among millions of groups none is off by 5%.
_DISTINCT_SKETCH_BITS = 15


def approx_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order total percentiles per warehouse and client type, to within 0.1 of a percentile."""
    quantile_values = percentile_approx(
        "total", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    aggregated_df = (
        orders.filter(col("total").isNotNull())
        .groupBy("warehouse", "client_type")
        .agg(
            *alias_columns(
                order_count=count("*"),
                quantiles=map_from_arrays(lit(list(percentiles)), quantile_values),
            )
        )
    )
    quantiles_df = aggregated_df.select(
        "*", explode("quantiles").alias("percentile", "order_value")
    )
    return quantiles_df.select(
        "warehouse", "client_type", "percentile", "order_count", "order_value"
    )


def approx_distinct_orders(feed: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct orders per warehouse and UTC month, per warehouse, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the higher rollup levels.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("order_number"), _DISTINCT_SKETCH_BITS)
    sketches_df = (
        feed.filter(col("order_number").isNotNull())
        .groupBy("warehouse", month_start(to_utc_date("sent_at")).alias("month_start"))
        .agg(*alias_columns(deliveries=count("*"), sketch=sketch))
    )
    rollup_df = sketches_df.rollup("warehouse", "month_start").agg(
        *alias_columns(
            scope=label_values(
                grouping_id(), {0: "warehouse_month", 1: "warehouse"}, "all"
            ),
            deliveries=F.sum("deliveries"),
            distinct_orders=hll_sketch_estimate(hll_union_agg("sketch")),
        )
    )
    return rollup_df.select(
        "scope", "warehouse", "month_start", "deliveries", "distinct_orders"
    )


def approx_busiest_series(orders: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the series that account for at least ``1 / one_in`` of all orders.

    Partial aggregation makes counting as cheap as a sketch here, so the result is exact.
    """
    return find_frequent_groups(orders, SERIES_KEYS, one_in).withColumnRenamed(
        "row_count", "approx_orders"
    )
