"""Deduplication and primary key checks. Each operator reduces map-side, so hot keys do not skew the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, when

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.joins import join_lookup
from ledgermark.operators.sizing import checkpoint_and_measure


def get_latest_per_key(
    rows: DataFrame, key_col: str, version_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest version for each non-null key. Null versions rank lowest.

    Spark also applies the limit of one row per key before the shuffle. No shuffle is needed if the rows are
    already partitioned by the ``within`` columns, which must be functionally dependent on the key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*within, key_col).orderBy(desc_nulls_last(version_col))
    )
    return (
        rows.filter(col(key_col).isNotNull())
        .withColumn("_age", row_number)
        .filter(col("_age") == 1)
        .drop("_age")
    )


def flag_first_occurrence(
    rows: DataFrame, key_col: str, position_col: str, is_eligible: Column | None = None
) -> DataFrame:
    """Add ``is_first``: whether the row has the lowest position among the eligible rows with its key.

    Only keys and positions are shuffled to find the duplicate keys, which are usually few.
    """
    eligible_position = (
        col(position_col)
        if is_eligible is None
        else when(is_eligible, col(position_col))
    )
    grouped = rows.withColumn("_claim", eligible_position).groupBy(key_col)
    counts_df = grouped.agg(
        *alias_columns(
            frequency=count("*"), _first=F.min("_claim"), _is_repeated=count("*") > 1
        )
    )
    is_first = col(position_col).eqNullSafe(
        when(col("_is_repeated"), col("_first")).otherwise(eligible_position)
    )
    joined_df = join_lookup(
        rows,
        checkpoint_and_measure(counts_df.filter("_is_repeated")),
        [key_col],
        "frequency",
        "left",
    )
    return joined_df.withColumn("is_first", is_first).drop("_first", "_is_repeated")


def find_key_violations(rows: DataFrame, key_col: str, position_col: str) -> DataFrame:
    """Return the keys that are null or duplicated.

    ``record_count`` counts a key's rows, ``distinct_versions`` counts its distinct rows ignoring
    ``position_col`` (1 means exact duplicates), and ``first_position`` is the minimum of ``position_col``.
    """
    content_cols = [name for name in rows.columns if name != position_col]
    versions_df = rows.groupBy(*content_cols).agg(
        *alias_columns(_copies=count("*"), _first=F.min(position_col))
    )
    key_stats_df = versions_df.groupBy(key_col).agg(
        *alias_columns(
            record_count=F.sum("_copies"),
            distinct_versions=count("*"),
            first_position=F.min("_first"),
        )
    )
    return key_stats_df.filter(col(key_col).isNull() | (col("record_count") > 1))
