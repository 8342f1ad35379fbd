"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned, Spark's external sort makes duplicates adjacent, and a window compares them
byte for byte. Hashes are used only for partitioning, never to decide that two texts are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sha2,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgermark.llm.tables import get_shuffle_partitions
from ledgermark.llm.texts import WHITE_SPACE, select_id_and_text
from ledgermark.llm.verdicts import filter_by_verdicts, row_key
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.scratch import stage

# Fraction of rows sampled to detect hot keys. It affects partition balance, not the result.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 3
_SALTS_PER_RANGE = 2


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after collapsing consecutive ASCII whitespace to a single space.

    Returns for every row ``doc_id``, ``keep_id`` (the group's smallest id, null if all are null), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text and ``row_key``. Exactly one row per group is kept, even if
    the smallest id is duplicated. Null and empty texts form one group. Other columns are ignored, and empty input
    yields empty output.

    A text with too many duplicates for one task is salted into subgroups, which are merged by comparing their
    first rows.
    """
    subgroups_df = stage(
        _sort_and_group_duplicates(
            _salt_hot_keys(
                _add_partition_key(docs),
                _add_partition_key(docs.sample(_SAMPLE_FRACTION, seed=0)),
            )
        )
    )

    content_window = Window.partitionBy("split_content")
    merged_df = subgroups_df.filter(col("split_content").isNotNull()).select(
        "text_sha256",
        "run",
        F.min("run_id").over(content_window).alias("group_id"),
        F.sum("run_size").over(content_window).alias("group_size"),
    )
    keep_id = coalesce("group_id", "run_id")
    return subgroups_df.join(
        checkpoint_and_measure(merged_df).join_side, ["text_sha256", "run"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("leads") & keep_id.eqNullSafe(col("doc_id"))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def _add_partition_key(docs: DataFrame) -> DataFrame:
    df = select_id_and_text(docs).select(
        "doc_id", row_key().alias("row_key"), _normalise_whitespace().alias("content")
    )
    return df.withColumn("route", xxhash64("content"))


def _normalise_whitespace() -> Column:
    """Return the text as binary with whitespace collapsed. The regex runs only on texts with consecutive whitespace."""
    text_col = col("text")
    for char in WHITE_SPACE.decode().replace(" ", ""):
        text_col = replace(text_col, lit(char), lit(" "))

    def collapse_spaces(text: Column) -> Column:
        return when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(
            text
        )

    # Wrap the expression in an array so that it is evaluated once for all three references.
    return transform(array(text_col), collapse_spaces)[0].cast("binary")


def _salt_hot_keys(rows: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Add the salt column ``run``: 0 by default, or 1 to n for a text frequent enough to skew a partition."""
    key_counts = checkpoint_and_measure(
        sample_df.groupBy("route").agg(count("*").alias("seen"))
    ).rows
    total_salts = _SALTS_PER_RANGE * get_shuffle_partitions(rows.sparkSession)
    num_salts = ceil(col("seen") * total_salts / key_counts.agg(F.sum("seen")).scalar())
    hot_keys = (
        key_counts.filter(col("seen") >= _MIN_SAMPLE_COUNT)
        .select("route", num_salts.alias("runs"))
        .filter("runs > 1")
    )
    salt = coalesce(pmod(xxhash64("doc_id"), col("runs")) + 1, lit(0))
    # Safe to broadcast: each hot key exceeds 1 / ``total_salts`` of the sample, so there are fewer than ``total_salts``.
    return (
        rows.join(broadcast(hot_keys), "route", "left")
        .withColumn("run", salt)
        .drop("runs")
    )


def _sort_and_group_duplicates(rows: DataFrame) -> DataFrame:
    """Sort the rows and add the smallest id and the size of each subgroup with the same text and salt."""
    # Partition on the text's prefix and hash so that the range partitioner's sample stays small even for long texts.
    partition_cols = ["opening", "route", "run"]
    partitioned_df = rows.withColumn(
        "opening", substring("content", 1, 32)
    ).repartitionByRange(*partition_cols)
    ordered_window = Window.partitionBy(*partition_cols, "content").orderBy(
        asc_nulls_last("doc_id"), "row_key"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated_df = partitioned_df.withColumns(
        {
            "leads": row_number().over(ordered_window) == 1,
            "run_id": F.min("doc_id").over(unbounded_window),
            "run_size": count("*").over(unbounded_window),
        }
    )
    split_content = when(col("leads") & (col("run") > 0), col("content"))
    hashed_df = annotated_df.withColumns(
        {"text_sha256": sha2("content", 256), "split_content": split_content}
    )
    return hashed_df.drop("content", "opening", "route")
