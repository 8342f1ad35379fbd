"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark item.

Item-length sliding windows over each text's words are hashed with ``cgk``, and each candidate match is verified by
exact edit distance. The search does not shuffle the texts; items are sent to the tasks in blocks of bounded size.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_set,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgermark.llm.benchmark_index import MATCHES_TYPE, BenchmarkIndex
from ledgermark.llm.texts import (
    ROW_BYTES,
    select_id_and_text,
    apply_text_udf,
    valid_utf8_text,
)
from ledgermark.llm.verdicts import row_key
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.scratch import workspace

EDIT_RATE = 0.2
RECALL = 0.95
BLOCK_BYTES = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``: every matching ``item_id`` with its minimum number of ``edits``.

    ``benchmark_df`` has columns ``item_id`` and ``text``. Texts are compared as lower-case words without ASCII
    punctuation. An item matches a passage within ``edit_rate`` word substitutions, insertions or deletions per item
    word. There are no false positives. Exact matches are always found, matches at the edit limit are found with a
    probability of about ``recall``, and closer matches with a higher probability.

    Texts and items that are null or have no words never match, and duplicate items are reported once. Null and
    duplicate ids are passed through, other columns are ignored, and empty input yields empty output. The documents
    are scanned once per ``block_bytes`` of items, and a block's index needs about 40 times that much memory per task.
    Only the matches are materialised between blocks.
    """
    return _add_matches(
        select_id_and_text(docs), benchmark_df, edit_rate, recall, block_bytes
    ).select("doc_id", "matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, preserving all columns."""
    annotated_df = _add_matches(docs, benchmark_df, edit_rate, recall, block_bytes)
    return annotated_df.filter(size("matches") == 0).select("row.*")


def _add_matches(
    docs: DataFrame,
    benchmark_df: DataFrame,
    edit_rate: float,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``doc_id`` and ``matches``."""
    if not (0 <= edit_rate < 0.5 and 0 < recall < 1):
        raise ValueError(
            "The edit rate must be below 0.5, and the recall between 0 and 1"
        )
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    num_blocks = (
        items_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block_id: int) -> Column:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        return apply_text_udf(
            BenchmarkIndex(block_df.toArrow(), edit_rate, recall).search, MATCHES_TYPE
        )

    df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        row_key().alias("row_key"),
        search_block(0).alias("matches"),
    )
    matches = F.col("matches")
    if num_blocks > 1:
        join_condition = (F.col("row_key") == F.col("hit_key")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("hit_id"))
        df = df.join(
            _materialise_hits(docs, map(search_block, range(1, num_blocks))),
            join_condition,
            "left",
        )
        matches = coalesce(concat("matches", "hits"), matches)
    return df.select(
        "row", "doc_id", sort_array(array_distinct(matches)).alias("matches")
    )


def _materialise_hits(docs: DataFrame, search_cols: Iterable[Column]) -> DataFrame:
    """Run the searches sequentially and return the ``hits`` of each matching document, ready to be joined."""
    key_cols = F.col("doc_id").alias("hit_id"), row_key().alias("hit_key")
    with workspace() as save:
        hits = checkpoint_and_measure(
            reduce(
                DataFrame.union,
                (save(docs.select(*key_cols, inline(col))) for col in search_cols),
            )
        )
    grouped_df = hits.rows.groupBy("hit_id", "hit_key").agg(
        collect_set(struct("item_id", "edits")).alias("hits")
    )
    return hits.reshaped(grouped_df).join_side
