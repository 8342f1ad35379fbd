"""Apply deduplication verdicts, stored as narrow keep/drop rows, to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, min_by, struct, xxhash64

from ledgermark.llm.texts import text_or_empty
from ledgermark.operators.sizing import checkpoint_and_measure, measure_stored


def row_key() -> Column:
    """Hash the ID and text. Together with the ID, this distinguishes rows even if IDs are null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``verdicts`` (``doc_id``, ``row_key``, ``kept``), with all columns.

    At most one of the rows with the same ID and text can be kept. If few rows are dropped, no text is shuffled.
    """
    dropped_keys = checkpoint_and_measure(
        verdicts.groupBy("doc_id", "row_key")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
        .select(
            col("doc_id").alias("contested_id"),
            col("row_key").alias("contested_key"),
            "one_stays",
        )
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", row_key().alias("row_key")
    )
    join_condition = (col("row_key") == col("contested_key")) & col(
        "doc_id"
    ).eqNullSafe(col("contested_id"))
    retained_docs = keyed_docs.join(
        dropped_keys.join_side, join_condition, "left_anti"
    ).select("row")

    duplicate_keys = measure_stored(dropped_keys.rows.filter("one_stays"))
    if duplicate_keys.count:
        duplicate_groups = keyed_docs.join(
            duplicate_keys.join_side, join_condition, "left_semi"
        ).groupBy("doc_id", "row_key")
        retained_docs = retained_docs.union(
            duplicate_groups.agg(
                min_by("row", col("row").cast("string")).alias("row")
            ).select("row")
        )
    return retained_docs.select("row.*")
