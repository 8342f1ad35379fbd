"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgermark.catalog import QUERIES
from ledgermark.schemas import TABLE_SCHEMAS
from ledgermark.sources import keyed
from ledgermark.sources.files import Folder
from ledgermark.sources.lines import read_text
from ledgermark.sources.outputs import read_output
from ledgermark.sources.store import Store
from ledgermark.sources.tables import stream_table
from ledgermark.streaming import queries
from ledgermark.streaming.loading import OrderFileLoader, OrderLoader
from ledgermark.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    read_rows,
    fail_on_nth_call,
    collect_tuples,
    write_table,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def build_order_message(message_id, order_number, **overrides):
    defaults = {
        "warehouse": "North",
        "product_line": "Brakes",
        "client_type": "Wholesale",
        "payment_fee": "0.00",
    }
    return (
        {
            "message_id": message_id,
            "order_number": order_number,
            "order_date": "2021-06-01",
        }
        | defaults
        | overrides
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one file to the feed, resumes a streaming query and returns its result."""

    def append_and_resume(query, *messages):
        write_table(tmp_path, "order_feed", list(messages))
        return query(spark, str(tmp_path), str(tmp_path / "output"))

    return append_and_resume


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_processes_input_exactly_once_with_failures_before_and_after_commit(
    spark, name, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET_SQUARED", 40)
    for target_cls, method_name, call_number in (
        (Folder, "publish_text", 2),
        (Store, "_put_in_place", 1),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            fail_on_nth_call(patch, target_cls, method_name, call_number)
            QUERIES[name](spark, odd_dir, str(tmp_path), ONE_FILE_PER_BATCH)

    assert_matches_sql(
        QUERIES[name](spark, odd_dir, str(tmp_path), ONE_FILE_PER_BATCH), name, odd_dir
    )
    assert Store(spark, str(tmp_path)).mark == 2


@pytest.mark.parametrize(
    "name", ["stream_top_lines_by_warehouse", "stream_score_by_study_band"]
)
def test_stream_without_input_files_returns_result(spark, name, tmp_path):
    for table in TABLE_SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    write_table(tmp_path, "order_ledger", [{"order_number": "A"}])

    assert QUERIES[name](spark, str(tmp_path)).count() == (
        name == "stream_top_lines_by_warehouse"
    )


def test_streaming_load_matches_batch_load(spark, odd_dir):
    loader = OrderLoader(Store(spark))
    summary_pdf = loader.run(
        stream_table(spark, odd_dir, "order_csv_lines", files_per_batch=1)
    ).toPandas()

    assert_matches_sql(loader.orders(), "load_orders", odd_dir)
    quarantined_lines = dict(
        collect_tuples(loader.quarantine().select("line_id", "raw_line"))
    )
    assert (
        loader.quarantine().count()
        == len(quarantined_lines)
        == summary_pdf.invalid.sum() + summary_pdf.repeated.sum()
    )
    source_lines = {
        line["line_id"]: line["raw_line"]
        for line in read_rows(odd_dir, "order_csv_lines")
    }
    assert quarantined_lines.items() <= source_lines.items()


def test_csv_files_load_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    files = {
        "z.csv": "header\nA,,First,,,,,,,\nbroken\n",
        "a.csv": "header\r\nA,,Second,,,,,,,\r\nB,,,,,,,,,",
    }
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
        loader = OrderFileLoader(Store(spark, str(tmp_path / "output")))
        summary_df = loader.run(read_text(spark.readStream, str(input_dir)))

    assert sorted(
        collect_tuples(loader.orders().select("order_number", "warehouse"))
    ) == [("A", "First"), ("B", None)]
    assert dict(collect_tuples(loader.quarantine().select("line_id", "reason"))) == {
        3: "malformed",
        5: "order_number: repeated",
    }
    counts_by_file = {
        path.rpartition("/")[2]: counts for path, *counts in collect_tuples(summary_df)
    }
    assert counts_by_file == {"z.csv": [3, 1, 1, 0, 1], "a.csv": [3, 1, 0, 1, 1]}


def test_late_and_duplicate_messages_do_not_overwrite_latest_version(
    spark, deliver, tmp_path
):
    first_batch = [build_order_message(5, "A", total="5"), build_order_message(6, None)]
    deliver(queries.stream_current_orders, *first_batch)

    current_df = deliver(
        queries.stream_current_orders,
        build_order_message(3, "A", total="3"),
        *first_batch,
    )

    assert collect_tuples(
        current_df.select("order_number", "total", "last_message_id", "versions")
    ) == [("A", 5, 5, 2)]
    quarantine_df = read_output(Store(spark, str(tmp_path / "output")), "quarantine")
    assert collect_tuples(quarantine_df.select("message_id", "reason")) == [
        (6, "missing_key")
    ]


def test_corrections_retract_orders_from_wholesale_report(deliver):
    query = queries.stream_wholesale_monthly_revenue
    initial_df = deliver(
        query,
        build_order_message(1, "A", total="10"),
        build_order_message(2, "B"),
        build_order_message(3, "C", total="7", warehouse="South"),
    )
    assert sorted(collect_tuples(initial_df)) == [
        ("Brakes", "June", "North", 2, 10),
        ("Brakes", "June", "South", 1, 7),
    ]

    corrections = [
        build_order_message(4, "A", total="10", order_date="2021-07-01"),
        build_order_message(5, "C", client_type="Retail"),
    ]
    corrected_df = deliver(query, *corrections)
    assert sorted(collect_tuples(corrected_df)) == [
        ("Brakes", "July", "North", 1, 10),
        ("Brakes", "June", "North", 1, None),
    ]


def test_warehouse_with_no_remaining_orders_is_removed_from_ranking(deliver, tmp_path):
    write_table(
        tmp_path,
        "order_ledger",
        [
            build_order_message(0, "A", total="1"),
            build_order_message(0, "B", total="2", warehouse="Idle"),
        ],
    )
    deliver(
        queries.stream_top_lines_by_warehouse,
        build_order_message(1, "C", total="3", warehouse="South"),
    )

    ranking_df = deliver(
        queries.stream_top_lines_by_warehouse,
        build_order_message(2, "A", total="4", warehouse="South"),
    )

    assert sorted(collect_tuples(ranking_df)) == [
        ("Brakes", "Idle", 2, 1),
        ("Brakes", "South", 7, 1),
    ]


def test_late_messages_split_and_remove_gaps(deliver):
    start = datetime(2021, 6, 1, tzinfo=UTC)

    def send_and_get_gaps(*hours, warehouse="North"):
        messages = [
            build_order_message(
                hour, None, sent_at=start + timedelta(hours=hour), warehouse=warehouse
            )
            for hour in hours
        ]
        gaps = (
            deliver(queries.stream_sales_gaps, *messages)
            .select("gap_start", "gap_end")
            .toArrow()
            .to_pylist()
        )
        return sorted(
            tuple(ts and (ts - start) / timedelta(hours=1) for ts in gap.values())
            for gap in gaps
        )

    assert send_and_get_gaps(0, 72, 272) == [(72, 272)]
    assert send_and_get_gaps(172) == [(72, 172), (172, 272)]
    assert send_and_get_gaps(100) == [(172, 272)]
    assert send_and_get_gaps(345, warehouse="South") == [(172, 272), (272, None)]


def test_leaderboard_outputs_do_not_expose_scores(spark, odd_dir, tmp_path):
    queries.stream_exam_leaderboard(spark, odd_dir, str(tmp_path))

    store = Store(spark, str(tmp_path))
    assert list(store.outputs) == ["exam_leaderboard"]
    assert (
        "exam_score"
        not in spark.read.parquet(
            str(tmp_path), recursiveFileLookup=True, mergeSchema=True
        ).columns
    )
    with pytest.raises(KeyError):
        read_output(store, "_state/leaders")


def test_store_and_checkpoint_mismatch_raises(spark, odd_dir, tmp_path):
    with Store(spark, str(tmp_path)).update(mark=7):
        pass

    with pytest.raises(StreamingQueryException, match="cannot follow batch 7"):
        queries.stream_exam_leaderboard(spark, odd_dir, str(tmp_path))
