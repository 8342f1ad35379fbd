"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, then tokenise.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage takes a session, the
previous stage's output, and that folder. All stages but the last only filter rows and preserve every column, whatever
its name. Null texts are treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgermark.llm.bpe import round_trip
from ledgermark.llm.decontamination import drop_contaminated
from ledgermark.llm.exact_dedup import drop_exact_copies
from ledgermark.llm.jaccard_join import drop_near_duplicates
from ledgermark.llm.quality import drop_low_quality
from ledgermark.llm.queries import (
    load_default_tokenizer,
    digest_tokens,
    train_quality_model_from_labels,
)
from ledgermark.llm.tables import read_corpus_table
from ledgermark.session import get_or_create_session
from ledgermark.sources.scratch import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects. Keep all if none is labelled good."""
    return drop_low_quality(docs, train_quality_model_from_labels(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity on five-word shingles; keep one smallest-id row per cluster."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to one edit per five words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, checksums of the token ids and decoded text, and ``packed_ids`` for each row."""
    return digest_tokens(round_trip(docs, load_default_tokenizer(spark)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_checkpoint = IterationCheckpoint(spark)
    for _, apply_stage in STAGES:
        docs = stage_checkpoint.save(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
