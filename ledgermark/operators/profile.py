"""Column-level data profiling."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    explode,
    inline,
    least,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.joins import with_group_totals


def profile_columns(rows: DataFrame, primary_key: str | None = None) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, range and most frequent value.

    Values are compared in their native type and returned as strings; ties for most frequent go to the
    smallest value. Passing a ``primary_key`` that is known to be unique avoids shuffling its values.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in rows.dtypes:
        if name != primary_key:
            columns_by_type[dtype].append(name)
    profiles = [
        _profile_same_type_columns(rows, columns)
        for columns in columns_by_type.values()
    ]
    if primary_key:
        profiles.append(_profile_key_column(rows, primary_key))
    return reduce(DataFrame.unionByName, profiles)


def compute_value_ranges(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count (``values``), ``min_value`` and ``max_value`` of each numeric ``attribute``."""
    ranges = [
        struct(
            *alias_columns(
                attribute=lit(name),
                values=count(name),
                min_value=F.min(name).cast("double"),
                max_value=F.max(name).cast("double"),
            )
        )
        for name in columns
    ]
    return rows.agg(array(*ranges).alias("ranges")).select(inline("ranges"))


def find_spelling_variants(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each ``label`` that differs from its ``usual_label`` only in case, surrounding spaces or Unicode form.

    ``usual_label`` is the most frequent spelling, with ties broken by code point order.
    """
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "label").filter(
        col("label").isNotNull()
    )
    counts_df = unpivoted_df.groupBy("column_name", "label").agg(
        count("*").alias("frequency")
    )
    normalised_df = counts_df.withColumn("_word", collate(trim("label"), "UNICODE_CI"))
    with_canonical_df = with_group_totals(
        normalised_df,
        ["column_name", "_word"],
        usual_label=min_by("label", struct(-col("frequency"), "label")),
        usual_frequency=F.max("frequency"),
    )
    return with_canonical_df.filter(col("label") != col("usual_label")).drop("_word")


def _profile_same_type_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns of one type in a single pass."""
    value = col("value")
    frequency = col("frequency")
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("frequency")
    )
    # Add a zero-frequency row per column so that every column is profiled even if the table is empty.
    placeholders_df = rows.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(column_name=explode(lit(list(columns))), frequency=lit(0))
    )
    non_null_frequency = when(value.isNotNull(), frequency).otherwise(0)
    return (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                null_count=F.sum(frequency - non_null_frequency),
                distinct_count=count(value),
                min_value=F.min(value).cast("string"),
                max_value=F.max(value).cast("string"),
                top_value=min_by(value, struct(-non_null_frequency, value)).cast(
                    "string"
                ),
                top_count=F.max(non_null_frequency),
            )
        )
    )


def _profile_key_column(rows: DataFrame, key_col: str) -> DataFrame:
    return rows.agg(
        *alias_columns(
            column_name=lit(key_col),
            null_count=count("*") - count(key_col),
            distinct_count=count(key_col),
            min_value=F.min(key_col).cast("string"),
            max_value=F.max(key_col).cast("string"),
            top_value=F.min(key_col).cast("string"),
            top_count=least(count(key_col), lit(1)),
        )
    )
