"""Query entry points that run the customer analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgermark.customers import behaviour
from ledgermark.sources.tables import read_table


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return behaviour.compute_rfm_scores(read_table(spark, data_dir, "orders"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each customer acquisition cohort."""
    return behaviour.compute_cohort_retention(read_table(spark, data_dir, "orders"))


def customer_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-purchase counts and lift for pairs of products bought by the same customers."""
    return behaviour.compute_product_affinity(
        *(read_table(spark, data_dir, name) for name in ("orders", "lineitem", "part"))
    )
