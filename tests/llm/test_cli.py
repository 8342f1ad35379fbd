"""End-to-end tests for the corpus CLI commands, run individually and chained as a pipeline."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from ledgermark.llm import warc
from ledgermark.llm.cli import main
from ledgermark.llm.queries import RANK_FILE
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    create_documents_df,
    generate_prose,
)


@pytest.fixture
def stored(tmp_path_factory):
    def write_parquet(df):
        path = str(tmp_path_factory.mktemp("input") / "table")
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


def test_pipeline_from_raw_documents_to_token_shards(spark, stored, run, tiktoken_ids):
    clean_texts = {i: generate_prose(i, 100 + i) for i in range(150)}
    benchmark_text = generate_prose("item", 30)
    # The low-quality documents are synthetic test data.
    low_quality_rows = [
        (200 + i, "$$$ ".join(generate_prose(-i, 80).upper().split()))
        for i in range(30)
    ]
    rows_to_drop = [
        *low_quality_rows,
        (300, clean_texts[1]),
        (400, apply_random_edits(clean_texts[140], 1, 0)),
        (500, f"{generate_prose('host', 90)} {benchmark_text}"),
    ]
    table_path = stored(
        create_documents_df(spark, [*clean_texts.items(), *rows_to_drop])
    )
    trusted_path = stored(create_documents_df(spark, [*clean_texts.items()]))

    table_path = run("filter-quality", table_path, "--trusted", trusted_path)
    table_path = run("drop-near-copies", run("drop-copies", table_path))
    table_path = run(
        "decontaminate",
        table_path,
        "--benchmark",
        stored(create_documents_df(spark, [(0, benchmark_text)], "item_id")),
    )
    table_path = run(
        "tokenise",
        table_path,
        "--ranks",
        str(Path(os.environ["TOKENIZER_DIR"], RANK_FILE)),
    )
    sharded_rows = spark.read.parquet(
        run("shard", table_path, "--shards", "3")
    ).collect()

    assert {row.doc_id: row.ids for row in sharded_rows} == {
        doc_id: tiktoken_ids(text) for doc_id, text in clean_texts.items()
    }
    assert Counter(row.shard for row in sharded_rows) == {0: 50, 1: 50, 2: 50}


def test_redact_cut_repeats_and_score_commands(spark, stored, run):
    # The email address is synthetic test data.
    table_path = stored(
        create_documents_df(
            spark, [(1, "Write to ann@example.org today"), (2, "Write to us")]
        )
    )

    redacted_df = spark.read.parquet(run("redact", table_path))
    deduplicated_df = spark.read.parquet(
        run("cut-repeats", table_path, "--min-bytes", "9")
    )
    scores_df = spark.read.parquet(run("score", table_path, "--training", table_path))

    assert redacted_df.count() == 2 and redacted_df.filter("text LIKE '%@%'").isEmpty()
    assert deduplicated_df.filter("doc_id = 2").first().kept == b"us"
    assert to_multiset(scores_df.filter("score < 0"), "doc_id", "n_tokens") == Counter(
        [(1, 5), (2, 4)]
    )


def test_archive_does_not_overwrite_existing_output(spark, stored, run):
    page = (1, "https://example.org/", "<p>Hello</p>")
    table_path = stored(
        spark.createDataFrame([page], "page_id long, url string, html string")
    )

    archive_dir = run("archive", table_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("archive", table_path)

    assert to_multiset(
        warc.read_pages(warc.read_index(spark, archive_dir), archive_dir), "*"
    ) == Counter([page])
