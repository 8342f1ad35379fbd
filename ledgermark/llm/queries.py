"""Queries that run each operator on a full corpus table with its production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from ledgermark.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_model,
    quality,
    sharding,
    substring_dedup,
    warc,
)
from ledgermark.llm.pii.detector import detect_pii, train_detector
from ledgermark.llm.pii.examples import generate_synthetic_examples
from ledgermark.llm.tables import in_fold, read_corpus_table
from ledgermark.llm.texts import text_or_empty
from ledgermark.sources.scratch import new_scratch_folder

NUM_SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Each model's held-out test fold, as (number of folds, fold index). These documents are excluded from training.
LANGUAGE_MODEL_TEST_FOLD = 7, 2
QUALITY_TEST_FOLD = 3, 1


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read the records back through the index and return their metadata."""
    archive_dir = new_scratch_folder(spark)
    index_df = warc.write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    records_df = warc.read_records(index_df, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shuffled shards balanced by row count, and return a manifest of their slots."""
    assigned_df = sharding.assign_shards(
        _read_documents(spark, data_dir), NUM_SHARDS, key=None
    )
    text_bytes = text_or_empty().cast("binary")
    return sharding.write_shards(assigned_df, new_scratch_folder(spark)).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_join.find_near_copies(
        _read_documents(spark, data_dir), width=4, similarity=0.85
    ).drop("kept", "row_key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds and a unigram baseline."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_TEST_FOLD)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes, returning each document's removal counts and remaining-text checksum."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.remove_repeats(
        _read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the spans matched by strict rules."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter("proved", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = detect_pii(
        _read_documents(spark, data_dir), train_detector(generate_synthetic_examples())
    )
    return pii_df.withColumn(
        "proved", F.filter("spans", lambda span: span.strict)
    ).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("proved"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token ids and the decoded bytes."""
    return digest_tokens(
        bpe.round_trip(_read_documents(spark, data_dir), load_default_tokenizer(spark))
    ).drop("packed_ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and flag the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "row_key"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark matches and minimum edit distance, allowing one edit per five words."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.edits").alias("fewest_edits"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the positive labels in two of three folds."""
    docs = _read_documents(spark, data_dir)
    return quality.score_quality(
        docs, train_quality_model_from_labels(docs, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def train_quality_model_from_labels(
    docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on ``docs`` outside the test fold, using those labelled good as positives."""
    positives_df = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        "quality = 1"
    )
    return quality.train_quality_model(
        docs.filter(~in_fold(*QUALITY_TEST_FOLD)), positives_df
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        spark,
        f"file://{Path(tokenizer_dir or os.environ['TOKENIZER_DIR'], RANK_FILE).resolve()}",
    )


def digest_tokens(tokens_df: DataFrame) -> DataFrame:
    """Replace the decoded bytes in the output of ``bpe.round_trip`` with a token count and checksums."""
    return tokens_df.select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
