"""Tests that a store commits updates atomically and never deletes files it did not write."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc

from ledgermark.operators.sizing import SMALL_TABLE_SETTING
from ledgermark.sources import keyed, scratch
from ledgermark.sources.files import Folder
from ledgermark.sources.keyed import KeyedTable
from ledgermark.sources.store import Store
from ledgermark.sources.tables import create_local_df
from tests.support import settings, fail_on_nth_call, traffic, collect_tuples


def publish_versions(store, spark, *values):
    for value in values:
        with store.update(mark=value):
            store.replace("numbers", spark.range(value, value + 1, numPartitions=1))


def test_failed_update_is_rolled_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    publish_versions(store, spark, 1)

    with pytest.raises(ZeroDivisionError), store.update(mark=2):
        store.replace("numbers", spark.range(5))
        store.replace("more", spark.range(5))
        assert store.read("numbers").count() == 5
        assert list(Store(spark, str(tmp_path), read_only=True).outputs) == ["numbers"]
        raise ZeroDivisionError

    for reader in (store, Store(spark, str(tmp_path))):
        assert (
            list(reader.outputs),
            reader.mark,
            collect_tuples(reader.read("numbers")),
        ) == (["numbers"], 1, [(1,)])
    assert {file.parent for file in tmp_path.rglob("*.parquet")} == {
        tmp_path / "numbers"
    }


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    publish_versions(first_writer, spark, 0, 1)

    with pytest.raises(FileExistsError):
        publish_versions(stale_writer, spark, 2)

    assert collect_tuples(Store(spark, str(tmp_path)).read("numbers")) == [(1,)]


def test_replaced_tables_are_deleted_from_current_run_and_archived_from_earlier_runs(
    spark, tmp_path
):
    publish_versions(Store(spark, str(tmp_path)), spark, 1)

    reopened_store = Store(spark, str(tmp_path))
    publish_versions(reopened_store, spark, 2, 3, 4)

    ids_by_folder = {
        file.parent: pq.read_table(file)["id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    }
    assert ids_by_folder == {
        tmp_path / "numbers": [4],
        tmp_path / "_retired/v00000002/numbers": [1],
    }
    assert reopened_store.unused_folders() == [str(tmp_path / "_retired/v00000002")]
    assert [file.name for file in tmp_path.glob("_version*")] == [
        "_version-00000004.json"
    ]


def test_unmanaged_folder_is_not_overwritten(spark, tmp_path):
    (tmp_path / "numbers").mkdir()

    with pytest.raises(FileExistsError, match="not written by this store"):
        publish_versions(Store(spark, str(tmp_path)), spark, 1)


@pytest.mark.parametrize("rename", [2, 3, 4, 5])
def test_commit_interrupted_between_renames_is_recovered_by_next_run(
    spark, tmp_path, monkeypatch, rename
):
    def write_both_tables(value):
        store = Store(spark, str(tmp_path))
        with store.update():
            for name in ("a", "b"):
                store.replace(name, spark.range(value, value + 1, numPartitions=1))

    write_both_tables(1)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        fail_on_nth_call(patch, Folder, "rename", rename)
        write_both_tables(2)

    assert [
        collect_tuples(Store(spark, str(tmp_path), read_only=True).read(name))
        for name in "ab"
    ] == [[(2,)]] * 2
    Store(spark, str(tmp_path))
    assert [pq.read_table(tmp_path / name)["id"].to_pylist() for name in "ab"] == [
        [2],
        [2],
    ]


def test_folder_discard_rejects_unmanaged_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")

    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard("theirs")

    assert (tmp_path / "theirs").exists()


def test_scratch_data_is_staged_in_configured_folder_and_cleaned_up(spark, tmp_path):
    scratch.get_shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}
        ), scratch.staged(spark.range(3)) as df:
            assert all(str(tmp_path) in file for file in df.inputFiles())

    assert list(tmp_path.iterdir()) == []


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_iteration_checkpoint_keeps_latest_copy_and_does_not_inflate_size_estimates(
    spark, capsys
):
    checkpoint = scratch.IterationCheckpoint(spark)
    state_df = spark.range(3)
    files = []
    for _ in range(5):
        state_df = checkpoint.save(state_df.join(state_df, "id"))
        files.append(Path(urlparse(state_df.inputFiles()[0]).path))

    state_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert [file.exists() for file in files] == [False] * 4 + [True]


def test_keyed_table_replaces_rows_by_key_and_is_readable_as_plain_parquet(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET_SQUARED", 2)
    rng = random.Random(5)
    expected = {}
    bucket_counts = []
    keys = [None, *range(12)]

    for batch_size in (20, 3, 0, 1, 300, 2, 0):
        rows = [(rng.choice(keys), rng.getrandbits(60)) for _ in range(batch_size)]
        replaced_keys = [rng.choice(keys), *(key for key, _ in rows)]
        store = Store(spark, str(tmp_path))
        table = KeyedTable(store, "groups", ["key"], null_keys=True)
        with store.update():
            updates_df = create_local_df(spark, rows, "key int, value bigint")
            table.replace_keys(
                create_local_df(spark, list(zip(replaced_keys)), "key int"), updates_df
            )
        expected |= {
            key: [row for row in rows if row[0] == key] for key in replaced_keys
        }

        parquet_rows = [
            (row["key"], row["value"])
            for row in pq.read_table(tmp_path / "groups").to_pylist()
        ]
        assert (
            Counter(collect_tuples(table.read()))
            == Counter(parquet_rows)
            == Counter(sum(expected.values(), []))
        )
        bucket_counts.append(store["groups"].buckets.count)

    assert bucket_counts == [4] * 4 + [16] * 3
    matched_rows = collect_tuples(
        table.lookup(create_local_df(spark, [(None,), (2,), (2,)], "key int"))
    )
    assert Counter(matched_rows) == Counter(expected[None] + expected[2])


def test_add_accumulates_deltas_and_deletes_zero_count_keys(spark):
    store = Store(spark)
    table = KeyedTable(store, "sums", ["key"], null_keys=True)

    for deltas in (
        [("a", 2, 10), ("b", 1, 5), (None, 1, None)],
        [("a", -1, -4), ("b", -1, -5), ("c", 1, 1)],
    ):
        with store.update():
            affected_keys = collect_tuples(
                table.add(
                    create_local_df(
                        spark, deltas, "key string, rows bigint, amount bigint"
                    ),
                    "rows",
                )
            )

    assert sorted(affected_keys) == [("a",), ("b",), ("c",)]
    assert collect_tuples(table.read().orderBy(asc("key"))) == [
        (None, 1, None),
        ("a", 1, 6),
        ("c", 1, 1),
    ]


@pytest.mark.parametrize(
    ("small_bytes", "stored_shuffles"), [(1 << 20, 0), (1500, 1), (0, 3)]
)
def test_large_table_is_updated_by_bucket_range(
    spark, tmp_path, monkeypatch, small_bytes, stored_shuffles
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET_SQUARED", 40)
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    old_rows = [(key, value) for key in [None, *range(499)] for value in (1, 2)]
    changed_keys = [None, *range(0, 1000, 30)]
    new_rows = [(key, 3) for key in changed_keys[::2]]
    store = Store(spark, str(tmp_path))
    table = KeyedTable(store, "groups", ["key"], null_keys=True)
    keys_df = create_local_df(spark, list(zip(changed_keys * 2)), "key int")
    conf = {
        SMALL_TABLE_SETTING: str(small_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    with settings(spark, conf), store.update():
        table.create(
            create_local_df(spark, old_rows, "key int, value int"), len(old_rows)
        )
        matched_rows = collect_tuples(table.lookup(keys_df))
        with traffic(spark) as metrics:
            table.replace_keys(
                keys_df, create_local_df(spark, new_rows, "key int, value int")
            )

    assert Counter(matched_rows) == Counter(
        row for row in old_rows if row[0] in changed_keys
    )
    parquet_rows = [
        (row["key"], row["value"])
        for row in pq.read_table(tmp_path / "groups").to_pylist()
    ]
    assert Counter(parquet_rows) == Counter(
        [row for row in old_rows if row[0] not in changed_keys] + new_rows
    )
    assert round(metrics["shuffled"] / len(old_rows)) == stored_shuffles
    assert Counter(collect_tuples(table.lookup(keys_df))) == Counter(new_rows)
    assert list(tmp_path.glob("_pending/*")) == []


def test_upserts_into_large_table_trigger_file_compaction(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(keyed, "MOST_FILES_PER_BUCKET", 2)
    store, file_counts = Store(spark), []
    table = KeyedTable(store, "numbers", ["id"])

    for start_id in range(0, 20, 5):
        with store.update():
            table.upsert(spark.range(start_id, start_id + 10))
        file_counts.append(len(table.read().inputFiles()))

    assert file_counts == [1, 2, 1, 2]
    assert sorted(collect_tuples(table.read())) == list(zip(range(25)))
