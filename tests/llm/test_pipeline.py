"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np

import corpus_pipeline
from ledgermark.llm.tables import SCHEMAS
from ledgermark.sources.scratch import stage
from ledgermark.sources.tables import create_local_df, get_table_path
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    create_documents_df,
    generate_prose,
)

BENCHMARK_ITEM = generate_prose("item", 30)


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_local_df(spark, tables.get(name, []), SCHEMAS[name]).coalesce(
            1
        ).write.parquet(get_table_path(data_dir, name))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, tmp_path, tiktoken_ids
):
    clean_texts = {i: generate_prose(i, 100 + i) for i in range(150)} | {
        None: generate_prose("no id", 90)
    }
    # Synthetic low-quality documents.
    low_quality_texts = {
        200 + i: "$$$ ".join(generate_prose(-i, 80).upper().split()) for i in range(30)
    }
    dropped_by_stage = [
        list(low_quality_texts.items()),
        [
            (300, clean_texts[1]),
            (301, clean_texts[2].replace(" ", "  ")),
            (3, clean_texts[3]),
        ],
        [
            (400, apply_random_edits(clean_texts[140], 1, 0)),
            (401, apply_random_edits(clean_texts[140], 2, 1)),
        ],
        [
            (
                500,
                f"{generate_prose('host', 90)} {apply_random_edits(BENCHMARK_ITEM, 1, 0)} {generate_prose('rest', 40)}",
            )
        ],
    ]
    labels = (
        [(doc_id, 1, 0) for doc_id in range(150)]
        + [(doc_id, 0, None) for doc_id in low_quality_texts]
        + [(None, None, None)]
    )
    data_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(0, BENCHMARK_ITEM), (None, None)]
    )
    docs = input_df = create_documents_df(
        spark, sum(dropped_by_stage, list(clean_texts.items()))
    )

    for stage_number, (_, apply_stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = stage(apply_stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert to_multiset(docs, "doc_id", "text") == Counter(
            sum(dropped_by_stage[stage_number:], [*clean_texts.items()])
        )

    tokenized_rows = corpus_pipeline.tokenise(spark, docs, data_dir).collect()
    token_ids = {
        row.doc_id: np.frombuffer(row.packed_ids, "<u4").tolist()
        for row in tokenized_rows
    }
    assert token_ids == {
        doc_id: tiktoken_ids(text) for doc_id, text in clean_texts.items()
    }


def test_null_empty_and_long_texts_without_labels_or_benchmark(
    spark, tmp_path, tiktoken_ids
):
    long_text = generate_prose("long", 200_000)
    documents = [
        (*row, None, None, None)
        for row in [(2, ""), (1, None), (None, None), (3, long_text), (4, " ")]
    ]

    tokenized_rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=documents)
    ).collect()

    assert {row.doc_id: row.n_tokens for row in tokenized_rows} == {
        1: 0,
        3: len(tiktoken_ids(long_text)),
        4: 1,
    }


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
