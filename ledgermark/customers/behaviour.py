"""Customer behaviour analytics: RFM scores, cohort retention and product affinity.

Each analysis pre-aggregates orders by customer to limit skew: even a customer with a third of all orders
reduces to a few rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.dates import month_index, month_start
from ledgermark.functions.money import MONEY_TYPE
from ledgermark.functions.numbers import safe_divide
from ledgermark.operators.cumulative import cumulative_counts
from ledgermark.operators.joins import join_lookup, with_group_totals
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.scratch import checkpoint


def compute_rfm_scores(orders: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each customer from 1 to ``num_bins`` on recency, frequency and monetary value (RFM).

    Scores are based on the fraction of customers with a strictly lower value, so ties get the same score. Recency is
    measured from the latest order date in the dataset. Prices that are null or cannot be cast to money are ignored.
    """
    revenue = coalesce(F.sum(col("price").try_cast(MONEY_TYPE)), lit(0)).cast(
        "decimal(38,2)"
    )
    agg_exprs = alias_columns(
        order_count=count("*"), last_order_date=F.max("day"), revenue=revenue
    )
    customers = checkpoint(
        _select_valid_orders(orders).groupBy("customer_id").agg(*agg_exprs)
    )

    scored = with_group_totals(customers, [], latest=F.max("last_order_date"))
    score_cols = {
        "recency_score": "last_order_date",
        "frequency_score": "order_count",
        "revenue_score": "revenue",
    }
    for score_col, value_col in score_cols.items():
        counts = cumulative_counts(customers, [], value_col)
        lookup = counts.rows.selectExpr(
            value_col,
            "frequency",
            f"int(1 + {num_bins:d} * below div group_size) AS {score_col}",
        )
        scored = join_lookup(scored, counts.reshaped(lookup), [value_col], "frequency")
    recency = datediff("latest", "last_order_date").alias("recency_days")
    return scored.select(
        "customer_id", "order_count", "last_order_date", recency, "revenue", *score_cols
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by the month of first order."""
    monthly_orders = (
        _select_valid_orders(orders)
        .groupBy("customer_id", month_start("day").alias("month_start"))
        .count()
    )
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    activity = (
        monthly_orders.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month_start")
        .agg(*alias_columns(active_customers=count("*"), order_count=F.sum("count")))
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.select(
        "cohort_month",
        "month_start",
        (month_index("month_start") - month_index("cohort_month")).alias(
            "months_since"
        ),
        "cohort_size",
        "active_customers",
        "order_count",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )


def compute_product_affinity(
    orders: DataFrame, line_items: DataFrame, parts: DataFrame
) -> DataFrame:
    """Compute customer counts and ``lift`` for each pair of products bought by the same customer."""
    order_products = line_items.join(
        parts, col("l_partkey") == col("p_partkey")
    ).select("l_orderkey", "p_name")
    purchases = (
        order_products.join(orders, col("l_orderkey") == col("o_orderkey"))
        .select("o_custkey", "p_name")
        .dropna()
    )
    # Basket size is bounded by the catalogue size. Group identical baskets so their pairs are generated only once.
    customer_baskets = purchases.groupBy("o_custkey").agg(
        sort_array(collect_set("p_name")).alias("basket")
    )
    baskets = checkpoint(
        customer_baskets.groupBy("basket").agg(count("*").alias("customers"))
    )

    products = baskets.select(
        "basket", "customers", posexplode("basket").alias("place", "product_a")
    )
    product_b = explode(F.slice("basket", col("place") + 2, size("basket"))).alias(
        "product_b"
    )
    pairs = products.select("product_a", product_b, "customers").groupBy(
        "product_a", "product_b"
    )
    pairs = pairs.agg(F.sum("customers").alias("customers_both"))
    buyer_counts = checkpoint_and_measure(
        products.groupBy("product_a").agg(F.sum("customers").alias("customers"))
    )
    for side in "ab":
        side_counts = buyer_counts.reshaped(
            buyer_counts.rows.toDF(f"product_{side}", f"customers_{side}")
        )
        pairs = pairs.join(side_counts.join_side, f"product_{side}")
    lift = safe_divide("customers_both", "customers_a") / safe_divide(
        "customers_b", baskets.agg(F.sum("customers")).scalar()
    )
    return pairs.select(
        "product_a",
        "product_b",
        "customers_both",
        "customers_a",
        "customers_b",
        lift.alias("lift"),
    )


def _select_valid_orders(orders: DataFrame) -> DataFrame:
    valid_orders = orders.filter(
        col("o_custkey").isNotNull() & col("o_orderdate").isNotNull()
    )
    return valid_orders.select(
        "o_custkey", to_date("o_orderdate"), "o_totalprice"
    ).toDF("customer_id", "day", "price")
