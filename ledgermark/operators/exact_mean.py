"""Mean of doubles in exact arithmetic, robust to large magnitudes and catastrophic cancellation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from ledgermark.functions.money import divide_to_cents
from ledgermark.functions.numbers import finite_or_null

# A mean of this magnitude or more overflows decimal(18,2) after rounding.
_OVERFLOW_THRESHOLD = Decimal("9999999999999999.995")

# A double above 2**53 is an integer mantissa below 2**62 times 256**place. Mantissas are summed per exponent.
_BASE256_EXPONENT_SQL = (
    "IF(abs(value) > pow(2, 53), int((log2(abs(value)) - 53) / 8), 0)"
)
_MANTISSA_SQL = "IF(abs(value) > pow(2, 53), bigint(value / pow(256, place)), CAST(value AS decimal(22,6)))"
# Combine the partial sums by Horner's method. An intermediate overflow implies that the final total is too large.
_TOTAL_SQL = """aggregate(
    sequence(array_max(map_keys(sums)), 0), CAST(0 AS decimal(38,6)),
    (total, place) -> try_add(try_multiply(total, 256), coalesce(try_element_at(sums, place), 0)))"""


def compute_exact_mean(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Each group's mean of the finite values, taken to six decimals, rounded once to a decimal(18,2) ``name``.

    It is null if there are no such values, or if that type cannot hold it.
    """
    # Casting a double to a decimal is slow, so do it once per distinct value.
    counts_df = (
        rows.select(*group_cols, finite_or_null(value_col).alias("value"))
        .groupBy(*group_cols, "value")
        .agg(count("value").alias("size"))
    )
    by_exponent = counts_df.withColumn("place", expr(_BASE256_EXPONENT_SQL)).groupBy(
        *group_cols, "place"
    )
    by_exponent = by_exponent.agg(
        expr(f"sum({_MANTISSA_SQL} * size) AS total"), expr("sum(size) AS size")
    )
    partial_sums = map_from_entries(collect_list(struct("place", "total"))).alias(
        "sums"
    )
    totals_df = (
        by_exponent.groupBy(*group_cols)
        .agg(partial_sums, expr("sum(size) AS size"))
        .withColumn("total", expr(_TOTAL_SQL))
    )
    total, size = col("total"), col("size")
    is_in_range = F.abs(total) < (
        size.cast("decimal(15,0)") * lit(_OVERFLOW_THRESHOLD)
    ).cast("decimal(38,6)")
    return totals_df.select(
        *group_cols, divide_to_cents(when(is_in_range, total), size).alias(output_col)
    )
