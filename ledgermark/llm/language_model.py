"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

The model predicts a token's symbol from its context (``maxent``), then the word within that symbol from its add-one
smoothed count (``vocabulary``). Before training, it approximates the add-one unigram model reported as the baseline.

Training runs for one epoch, split into a few rounds. In each round, tasks start from the same weights and take
gradient steps on their own partition, then their weight deltas are averaged in a shuffle (iterative parameter
mixing; McDonald et al., 2010).
"""

import math
from collections.abc import Iterable, Iterator
from copy import deepcopy
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
)

from ledgermark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    segment_sums,
    unpack_binary_array,
)
from ledgermark.llm.maxent import BRANCHING_FACTOR, MaxEnt
from ledgermark.llm.texts import select_id_and_text, split_batches
from ledgermark.llm.verdicts import row_key
from ledgermark.llm.vocabulary import Lexicon, Vocabulary, build_vocabulary
from ledgermark.sources.scratch import stage

LEXICON_WORDS = 1 << 22
# Target tokens per task and round. With fewer, shuffling the deltas costs more than computing them.
_TOKENS_PER_TASK = 4 << 20
_TASKS_PER_CORE = 4

# Deltas are shuffled in blocks of weight rows, and each row carries its update count.
_NUM_BLOCKS = 640
_DELTA_DTYPE = np.dtype(
    [("updates", np.float32), ("weights", np.float16, BRANCHING_FACTOR)]
)
_DELTAS_SCHEMA = "block long, changes binary"


class LanguageModel(NamedTuple):
    """A trained language model. Its vocabulary is stored as a table in the session's shared folder."""

    vocabulary: Vocabulary
    predictor: MaxEnt


def train_language_model(
    docs: DataFrame,
    rounds: int = 4,
    hash_bits: int = 14,
    lexicon_words: int = LEXICON_WORDS,
) -> LanguageModel:
    """Train on every token in ``docs``, including duplicate rows. Empty input yields an untrained model.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and words are compared by 64-bit hash. An end token is
    appended to every text, so a null or empty text has only that token. Each feature is hashed to ``hash_bits`` bits;
    the weights take 21 MB at 14 bits and double with each extra bit. ``lexicon_words`` limits how many word counts
    are broadcast; the rest are joined. Unlike the counts, the weights depend slightly on the input partitioning.
    """
    if rounds < 1 or not 6 <= hash_bits <= 24:
        raise ValueError("Training takes at least one round, and 6 to 24 hash bits")
    texts_df = select_id_and_text(docs)
    vocabulary = build_vocabulary(texts_df.select("text"), lexicon_words)
    predictor = MaxEnt.from_frequencies(vocabulary.masses, hash_bits)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        vocabulary.tokens // (rounds * _TOKENS_PER_TASK) + 1,
        _TASKS_PER_CORE * num_cores,
    )
    for round_idx in range(rounds):
        round_df = (
            texts_df.filter(pmod(row_key(), lit(rounds)) == round_idx)
            .select("text")
            .coalesce(num_tasks)
        )
        deltas_df = round_df.mapInArrow(
            partial(_train_partition, lexicon=vocabulary.lexicon, start=predictor),
            _DELTAS_SCHEMA,
        )
        merged_df = deltas_df.repartition("block").mapInArrow(
            partial(_merge_deltas, rows=len(predictor.weights)), _DELTAS_SCHEMA
        )
        delta = _average_deltas(
            merged_df.toArrow().to_batches(), len(predictor.weights)
        )
        weights = predictor.weights + delta["weights"]
        updates = predictor.updates + delta["updates"] / num_tasks
        predictor = MaxEnt(weights, updates, predictor.prior)
    return LanguageModel(vocabulary, predictor)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text as ``score``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the score under
    an add-one unigram baseline). A null or empty text is scored as a single end token. Null and duplicate ids are
    passed through, other columns are ignored, and empty input yields empty output.
    """
    vocabulary = model.vocabulary
    score_fn = partial(
        _score_batches,
        lexicon=vocabulary.lexicon,
        masses=vocabulary.masses,
        predictor=model.predictor,
    )
    schema = "doc_id long, n_tokens long, log_counts double, log_context double, rare array<long>"
    scored_df = stage(
        select_id_and_text(docs)
        .mapInArrow(score_fn, schema)
        .withColumn("row", monotonically_increasing_id())
    )
    rare_stats_df = (
        scored_df.select("row", explode("rare").alias("word"))
        .join(vocabulary.table, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("occurrences") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0))
    doc_stats_df = scored_df.withColumn("rare", size("rare"))
    return doc_stats_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("rare") + coalesce("rare_known", lit(0))).alias(
            "n_known"
        ),
        (
            log_counts
            - col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        ).alias("base_score"),
        (log_counts + col("log_context")).alias("score"),
    )


def _train_partition(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, start: MaxEnt
) -> Iterator[pa.RecordBatch]:
    predictor = deepcopy(start)
    for batch in split_batches(batches):
        tokens = lexicon.tokens(batch["text"])
        predictor.learn(
            predictor.feature_rows(tokens.words, tokens.symbols, tokens.offsets),
            tokens.symbols,
        )
    delta = np.empty(len(start.weights), _DELTA_DTYPE)
    delta["updates"], delta["weights"] = (
        predictor.updates - start.updates,
        predictor.weights - start.weights,
    )
    yield _pack_delta_blocks(delta)


def _merge_deltas(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    yield _pack_delta_blocks(_average_deltas(batches, rows))


def _pack_delta_blocks(delta: np.ndarray) -> pa.RecordBatch:
    blocks = delta.reshape(_NUM_BLOCKS, -1)
    updated_ids = np.flatnonzero(blocks["updates"].any(axis=1))
    offsets = np.arange(len(updated_ids) + 1) * blocks.shape[1]
    return pa.record_batch(
        {
            "block": updated_ids,
            "changes": pack_binary_array(blocks[updated_ids].ravel(), offsets),
        }
    )


def _average_deltas(batches: Iterable[pa.RecordBatch], rows: int) -> np.ndarray:
    """Return each weight row's mean delta, weighted by update count, along with its total update count."""
    delta = np.zeros((_NUM_BLOCKS, rows // _NUM_BLOCKS), _DELTA_DTYPE)
    weighted_sums: dict[int, np.ndarray] = {}
    for batch in batches:
        blocks = unpack_binary_array(batch["changes"], _DELTA_DTYPE)[0].reshape(
            -1, delta.shape[1]
        )
        for block_id, block in zip(batch["block"].to_pylist(), blocks, strict=True):
            delta["updates"][block_id] += block["updates"]
            weighted_sums[block_id] = (
                weighted_sums.get(block_id, 0)
                + block["weights"] * block["updates"][:, None]
            )
    for block_id, total in weighted_sums.items():
        delta["weights"][block_id] = (
            total / np.maximum(delta["updates"][block_id], 1)[:, None]
        )
    return delta.ravel()


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    lexicon: Lexicon,
    masses: np.ndarray,
    predictor: MaxEnt,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores. Counts for ``rare`` words, which are not in the lexicon, are joined in later."""
    log_masses = np.log10(np.maximum(masses, 1))
    scorer = predictor.scorer()
    for batch in split_batches(batches):
        words, symbols, counts, offsets = lexicon.tokens(batch["text"])
        log_context = scorer.log10_probabilities(
            predictor.feature_rows(words, symbols, offsets), symbols
        )
        is_rare = counts == 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_counts": segment_sums(np.log10(counts + 1), offsets),
                "log_context": segment_sums(log_context - log_masses[symbols], offsets),
                "rare": to_list_array(
                    words[is_rare].view(np.int64),
                    lengths_to_offsets(segment_sums(is_rare, offsets)),
                ),
            }
        )
