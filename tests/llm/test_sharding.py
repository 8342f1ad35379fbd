"""Tests for the Feistel permutation and the shard assignment derived from it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgermark.llm.sharding import FeistelPermutation, assign_shards, write_shards
from ledgermark.sources.scratch import stage
from tests.llm.corpus import to_multiset, create_documents_df
from tests.support import settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = permutation.forward(np.arange(size))

    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutations_are_uncorrelated_and_reject_out_of_range_indices():
    indices = np.arange(5000)
    first, second = (
        FeistelPermutation(10**13, seed).forward(indices) for seed in (1, 2)
    )

    assert abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        FeistelPermutation(10).forward(np.array([10]))


def test_shards_are_balanced_contiguous_and_sorted_by_slot(docs, rows, tmp_path):
    written_rows = write_shards(
        assign_shards(docs, 7, seed=3), str(tmp_path / "shards")
    ).collect()
    positions = np.array([7 * row.slot + row.shard for row in written_rows])

    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert sorted(positions) == list(range(len(rows)))
    assert FeistelPermutation(len(rows), 3).backward(positions).tolist() == [
        row.row_number for row in written_rows
    ]
    assert {(row["range"], row["hash"], row["row"]) for row in written_rows} == {
        ("range", "hash", "row")
    }
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sum(positions % 7 == 2)))


def test_assignment_is_independent_of_row_order_and_partitioning(spark, docs, rows):
    baseline = to_multiset(assign_shards(docs, 5), "doc_id", "text", "shard", "slot")

    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert (
            to_multiset(
                assign_shards(create_documents_df(spark, rows[::-1]), 5),
                "doc_id",
                "text",
                "shard",
                "slot",
            )
            == baseline
        )


def test_keyless_assignment_is_independent_of_file_splits(spark, docs, rows):
    with settings(
        spark, {"parquet.block.size": "2000", "parquet.page.size.row.check.min": "5"}
    ):
        staged_df = stage(docs)
    baseline = to_multiset(
        assign_shards(staged_df, 5, key=None), "doc_id", "text", "shard", "slot"
    )

    assert Counter(row[:2] for row in baseline) == Counter(rows)
    assert sorted(5 * slot + shard for *_, shard, slot in baseline) == list(
        range(len(rows))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert (
            to_multiset(
                assign_shards(staged_df, 5, key=None), "doc_id", "text", "shard", "slot"
            )
            == baseline
        )
    with pytest.raises(ValueError, match="by a key"):
        assign_shards(staged_df.filter("doc_id > 100"), 5, key=None)


@pytest.mark.parametrize("key", [["doc_id"], None])
def test_empty_input(no_docs, tmp_path, key):
    assert (
        write_shards(
            assign_shards(stage(no_docs), 4, key=key), str(tmp_path / "shards")
        ).collect()
        == []
    )
