"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

from collections import Counter

import pytest
from pyspark import TaskContext

from ledgermark.llm.decontamination import find_contamination
from ledgermark.llm.exact_dedup import drop_exact_copies
from ledgermark.llm.jaccard_join import find_near_copies
from ledgermark.llm.language_model import score_texts, train_language_model
from ledgermark.llm.quality import score_quality, train_quality_model
from ledgermark.llm.sharding import assign_shards, write_shards
from ledgermark.llm.substring_dedup import remove_repeats
from ledgermark.sources.scratch import new_scratch_folder
from tests.llm.corpus import create_documents_df, generate_prose


def written_shards(docs):
    return write_shards(assign_shards(docs, 5), new_scratch_folder(docs.sparkSession))


def contamination_in_blocks(docs):
    benchmark_df = create_documents_df(
        docs.sparkSession,
        [(1, generate_prose("passage", 60)), (2, generate_prose("twice", 40))],
        "item_id",
    )
    return find_contamination(docs, benchmark_df, block_bytes=400)


def quality_scores(docs):
    return score_quality(
        docs, train_quality_model(docs, docs.filter("length(text) BETWEEN 200 AND 900"))
    )


def language_model_scores(docs):
    return score_texts(docs, train_language_model(docs))


@pytest.fixture
def unreliable_docs(spark, docs):
    """Yield a documents DataFrame whose scan tasks fail on their first attempt, after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    spark.sparkContext.setLogLevel("OFF")
    yield docs.mapInArrow(fail_first_attempt, docs.schema)
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.parametrize(
    "operator",
    [
        drop_exact_copies,
        find_near_copies,
        remove_repeats,
        written_shards,
        contamination_in_blocks,
        quality_scores,
        language_model_scores,
    ],
)
def test_task_retries_do_not_change_results(operator, docs, unreliable_docs):
    expected = Counter(map(repr, operator(docs).collect()))

    assert Counter(map(repr, operator(unreliable_docs).collect())) == expected
