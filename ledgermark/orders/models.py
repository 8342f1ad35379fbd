"""Models of buying behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, log

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.labels import label_values
from ledgermark.operators.clustering import cluster_by_category_shares
from ledgermark.operators.factors import aggregate_bivariate_moments, with_linear_fit

# Maximum margin by which a warehouse may be closer to another segment's centroid than to its own.
_SEGMENT_TOLERANCE = 0.0009


def price_elasticity(orders: DataFrame) -> DataFrame:
    """Regress log quantity on log unit price per product line and client type; null if prices do not vary."""
    valid_df = orders.filter((col("quantity") > 0) & (col("unit_price") > 0))
    log_df = valid_df.withColumns(
        {"log_price": log("unit_price"), "log_quantity": log("quantity")}
    )
    x, y = col("log_price"), col("log_quantity")
    moments_df = log_df.groupBy("product_line", "client_type").agg(
        *alias_columns(
            moments=aggregate_bivariate_moments(x, y), mean_x=avg(x), mean_y=avg(y)
        )
    )
    fit_cols = alias_columns(
        order_count=col("size"),
        elasticity=col("slope"),
        intercept=expr("mean_y - slope * mean_x"),
    )
    return with_linear_fit(moments_df, "moments").select(
        "product_line", "client_type", *fit_cols
    )


def warehouse_segments(orders: DataFrame, k: int = 4) -> DataFrame:
    """Cluster warehouses into ``k`` segments by product line mix, numbered from 1 by descending order count."""
    clustered_df = cluster_by_category_shares(
        orders, "warehouse", "product_line", k, _SEGMENT_TOLERANCE
    )
    clusters = (
        clustered_df.groupBy("cluster").agg(F.sum("size").alias("orders")).collect()
    )
    sorted_clusters = sorted(clusters, key=lambda row: (-row.orders, row.cluster))
    segment = label_values(
        "cluster",
        {row.cluster: segment_id for segment_id, row in enumerate(sorted_clusters, 1)},
    )
    return clustered_df.select(
        "warehouse",
        *alias_columns(order_count=col("size"), segment=segment.cast("int"))
    )
