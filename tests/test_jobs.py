"""Test that batch jobs account for every input line, are idempotent, and recover from failures."""

from collections import Counter, defaultdict
from unittest.mock import create_autospec

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif
from ledgermark.operators.sizing import SMALL_TABLE_SETTING
from ledgermark.orders.reports import STANDARD_REPORTS
from ledgermark.plans import analysis, order_versions, queries, schedule
from ledgermark.plans.consolidation import apply_feed, consolidate_orders
from ledgermark.plans.loading import load_orders, load_students
from ledgermark.plans.order_book import KEY, merge_feed
from ledgermark.plans.order_versions import update_versions
from ledgermark.plans.revenue_summary import refresh_monthly_revenue
from ledgermark.sources import keyed
from ledgermark.sources.export import format_csv_record
from ledgermark.sources.files import Folder
from ledgermark.sources.lines import delivered_lines
from ledgermark.sources.outputs import read_output
from ledgermark.sources.store import Store
from ledgermark.sources.tables import read_table, get_table_path
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    read_csv_texts,
    create_df,
    read_rows,
    settings,
    fail_on_nth_call,
    traffic,
    collect_tuples,
    write_table,
)


def write_csv_files(data_dir, table, output_dir):
    """Recreate the source CSV files from a raw line table and return its rows ordered by ``line_id``."""
    lines = sorted(read_rows(data_dir, table), key=lambda line: line["line_id"])
    lines_by_file = defaultdict(list)
    for line in lines:
        lines_by_file[line["file_name"]].append(line["raw_line"] + "\n")
    output_dir.mkdir()
    for i, raw_lines in enumerate(lines_by_file.values()):
        (output_dir / f"delivery {i:03d}.csv").write_bytes("".join(raw_lines).encode())
    return lines


@pytest.mark.parametrize("is_large", [False, True])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tiny_dir, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    lines = write_csv_files(tiny_dir, "order_csv_lines", tmp_path / "inbox")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with delivered_lines(spark, str(tmp_path / "inbox")) as lines_df:
            actual = sorted(
                collect_tuples(lines_df.select("line_id", "line_no", "raw_line"))
            )

    expected = [
        (line["line_no"], line["raw_line"].removeprefix("\N{BYTE ORDER MARK}"))
        for line in lines
    ]
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


@pytest.mark.parametrize(
    ("load", "lines", "table"),
    [
        (load_orders, "order_csv_lines", "orders"),
        (load_students, "exam_csv_lines", "students"),
    ],
)
class TestLoads:
    def test_csv_load_matches_line_table_load(
        self, spark, tiny_dir, tmp_path, load, lines, table
    ):
        write_csv_files(tiny_dir, lines, tmp_path / "inbox")

        from_files, from_lines = (
            load(spark, input_path).read(table).drop("line_id").toArrow()
            for input_path in (str(tmp_path / "inbox"), get_table_path(tiny_dir, lines))
        )

        assert_same_table(from_files, from_lines)

    def test_every_line_is_skipped_loaded_or_quarantined(
        self, spark, odd_dir, load, lines, table
    ):
        input_lines = read_rows(odd_dir, lines)
        records = {
            line["line_id"]: line["raw_line"]
            for line in input_lines
            if line["line_no"] > 1
        }
        records = {
            line_id: text for line_id, text in records.items() if text not in ("", "\r")
        }

        store = load(spark, get_table_path(odd_dir, lines))

        quarantined = store.read("quarantine").collect()
        assert len(quarantined) + store.read(table).count() == len(records)
        assert all(
            line.reason and line.raw_line == records[line.line_id]
            for line in quarantined
        )


def test_load_is_idempotent_and_appends_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("header\nA,,First,,,,,,,\n")
    load_orders(spark, str(input_dir), str(output_dir))
    initial_paths = sorted(output_dir.rglob("*"))

    load_orders(spark, str(input_dir), str(output_dir))
    assert sorted(output_dir.rglob("*")) == initial_paths

    (input_dir / "2.csv").write_text('header\n"A",,Second,,,,,,,\nB,,Second,,,,,,,\n')
    store = load_orders(spark, str(input_dir), str(output_dir))
    assert dict(
        collect_tuples(store.read("orders").select("order_number", "warehouse"))
    ) == {"A": "First", "B": "Second"}
    assert collect_tuples(store.read("quarantine").select("line_id", "reason")) == [
        (4, "order_number: repeated")
    ]


def test_analysis_publishes_reports_atomically(spark, tiny_dir, tmp_path, monkeypatch):
    input_path = get_table_path(tiny_dir, "order_csv_lines")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        fail_on_nth_call(patch, analysis, "export_csv", 7)
        analysis.analyse_orders(spark, input_path, str(tmp_path))
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == []

    store = analysis.analyse_orders(spark, input_path, str(tmp_path))

    assert set(store.outputs) == {
        "orders",
        "quarantine",
        *(report.__name__ for report in STANDARD_REPORTS),
    }
    assert store.unused_folders() == []
    trend = STANDARD_REPORTS[-1](store.read("orders"))
    assert store.folder("monthly_revenue_trend") == str(
        tmp_path / "monthly_revenue_trend"
    )
    assert_same_table(
        read_output(store, "monthly_revenue_trend").toArrow(),
        trend.toArrow(),
        in_order=True,
    )


def test_multi_file_report_has_one_header_and_matches_returned_rows(
    spark, tiny_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        returned_rows = collect_tuples(
            queries.run_order_analysis(spark, tiny_dir, str(tmp_path))
        )

    assert len(read_csv_texts(tmp_path / "monthly_revenue_trend")) > 1
    csv_by_report = {
        name: "".join(read_csv_texts(tmp_path / name))
        for name in analysis.ORDER_REPORTS
    }
    saved_rows = [
        (name, line)
        for name, text in csv_by_report.items()
        for line in text.splitlines()
    ]
    assert sorted(returned_rows) == sorted(saved_rows) == sorted(set(saved_rows))


def test_load_scans_input_twice(spark, sample_dir):
    with traffic(spark) as metrics:
        load_orders(spark, get_table_path(sample_dir, "order_csv_lines"))

    assert metrics["read"] / len(
        read_rows(sample_dir, "order_csv_lines")
    ) == pytest.approx(2, abs=0.2)


@pytest.mark.parametrize("job", [merge_feed, refresh_monthly_revenue, update_versions])
def test_single_message_update_reads_and_writes_few_rows(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET_SQUARED", 16)
    ledger = read_table(spark, sample_dir, "order_ledger")
    orders = read_rows(sample_dir, "order_ledger")
    job(ledger, create_df(spark, "order_feed", []), str(tmp_path))

    with traffic(spark) as metrics:
        job(
            ledger,
            create_df(
                spark, "order_feed", [orders[99] | {"message_id": 1, "total": "1"}]
            ),
            str(tmp_path),
        )

    assert 0 < metrics["written"] < metrics["read"] < len(orders) / 10


def test_consolidation_deduplicates_orders_by_source_priority(spark, tmp_path):
    def read_order_sources():
        table = pq.read_table(tmp_path / "orders")
        return sorted(
            zip(table["order_number"].to_pylist(), table["source"].to_pylist())
        )

    history, ledger = (
        create_df(spark, "order_ledger", [{"order_number": key} for key in keys])
        for keys in ("ABC", "CD")
    )
    lines = [
        {"line_id": i, "line_no": i + 2, "raw_line": key + "," * 9}
        for i, key in enumerate("BBC")
    ]

    store = consolidate_orders(
        history, create_df(spark, "order_csv_lines", lines), ledger, str(tmp_path)
    )
    assert read_order_sources() == [
        ("A", "history"),
        ("B", "files"),
        ("C", "ledger"),
        ("D", "ledger"),
    ]
    assert collect_tuples(store.read("line_quarantine").select("line_id")) == [(1,)]

    apply_feed(
        create_df(
            spark,
            "order_feed",
            [{"message_id": ord(key), "order_number": key} for key in "DE"],
        ),
        store.path,
    )
    assert read_order_sources() == [
        ("A", "history"),
        ("B", "files"),
        ("C", "ledger"),
        ("D", "feed"),
        ("E", "feed"),
    ]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (merge_feed, "merge_order_feed"),
        (refresh_monthly_revenue, "refresh_monthly_revenue"),
        (update_versions, "order_version_history"),
    ],
)
def test_feed_jobs_handle_out_of_order_batches_replays_and_failures(
    spark, odd_dir, tmp_path, monkeypatch, job, name
):
    ledger, feed = (
        read_table(spark, odd_dir, table) for table in ("order_ledger", "order_feed")
    )
    newer_batch = feed.filter(col("message_id") >= 250)
    older_batch = feed.filter(col("message_id") < 300)

    job(ledger, newer_batch, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        fail_on_nth_call(patch, Folder, "publish_text", 1)
        job(ledger, older_batch, str(tmp_path))

    for batch in (older_batch, feed):
        assert_matches_sql(job(ledger, batch, str(tmp_path)), name, odd_dir)


def test_merge_quarantines_each_null_key_message_once(spark, odd_dir, tmp_path):
    ledger, feed = (
        read_table(spark, odd_dir, table) for table in ("order_ledger", "order_feed")
    )
    for _ in range(2):
        merge_feed(ledger, feed, str(tmp_path))

    quarantine = read_output(Store(spark, str(tmp_path)), "quarantine")

    null_key_ids = {
        row["message_id"]
        for row in read_rows(odd_dir, "order_feed")
        if row["order_number"] is None
    }
    assert sorted(row.message_id for row in quarantine.collect()) == sorted(
        null_key_ids
    )


@pytest.fixture
def tables_are_large(spark, monkeypatch):
    """Force keyed tables onto the code path used for millions of rows."""
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 1000, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_sparse_corrections(spark, order_count):
    """Return a ledger and a feed that updates every 100th order in it."""
    orders = [{"order_number": f"A{i}", "quantity": 1} for i in range(order_count)]
    messages = [
        order | {"message_id": i, "quantity": 2}
        for i, order in enumerate(orders[::100])
    ]
    return create_df(spark, "order_ledger", orders), create_df(
        spark, "order_feed", messages
    )


@pytest.mark.usefixtures("tables_are_large")
def test_version_history_shuffles_ledger_once(spark):
    with traffic(spark) as metrics:
        versions = update_versions(*make_sparse_corrections(spark, 5000))

    actual = collect_tuples(
        versions.groupBy("version_no", "quantity", "is_current").count()
    )
    assert sorted(actual) == [(1, 1, False, 50), (1, 1, True, 4950), (2, 2, True, 50)]
    assert metrics["shuffled"] < 1.2 * 5000


def test_version_history_handles_skewed_keys_in_large_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    ledger, feed = (
        read_table(spark, odd_dir, table) for table in ("order_ledger", "order_feed")
    )
    message_counts = [
        count
        for _, count in collect_tuples(
            feed.distinct().dropna(subset=KEY).groupBy(KEY).count()
        )
    ]
    assert min(message_counts) + 1 < max(message_counts)
    monkeypatch.setattr(
        order_versions, "MOST_STATES_PER_WINDOW", min(message_counts) + 1
    )
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 20)

    update_versions(ledger, feed.filter("message_id % 2 = 0"), str(tmp_path))

    assert_matches_sql(
        update_versions(ledger, feed, str(tmp_path)), "order_version_history", odd_dir
    )


@pytest.mark.usefixtures("tables_are_large")
def test_consolidation_shuffles_orders_once_and_feed_does_not_reshuffle(
    spark, tmp_path
):
    (history, feed), (ledger, _) = make_sparse_corrections(
        spark, 5000
    ), make_sparse_corrections(spark, 1000)

    with traffic(spark) as first_run:
        consolidate_orders(
            history, create_df(spark, "order_csv_lines", []), ledger, str(tmp_path)
        )
    with traffic(spark) as second_run:
        apply_feed(feed, str(tmp_path))

    table = pq.read_table(tmp_path / "orders")
    assert len(table["order_number"].unique()) == 5000
    assert Counter(table["source"].to_pylist()) == {
        "history": 3960,
        "ledger": 990,
        "feed": 50,
    }
    assert first_run["shuffled"] < 1.1 * 6000
    assert second_run["shuffled"] < 0.2 * 5000


@pytest.mark.usefixtures("tables_are_large")
def test_only_first_scheduled_run_shuffles_orders(spark, tmp_path):
    ledger, feed = make_sparse_corrections(spark, 5000)

    with traffic(spark) as first_run:
        schedule.refresh_reports(
            ledger, feed.filter("message_id < 10"), None, str(tmp_path)
        )
    with traffic(spark) as second_run:
        store = schedule.refresh_reports(ledger, feed, None, str(tmp_path))

    assert collect_tuples(
        read_output(store, "question_07_overall_order_quantity.csv")
    ) == [(None, 5050)]
    assert first_run["shuffled"] < 1.2 * 5000
    assert second_run["shuffled"] < 0.2 * 5000


def test_merge_preserves_unmatched_ledger_rows_with_duplicate_or_null_keys(spark):
    ledger = create_df(
        spark,
        "order_ledger",
        [{"order_number": key, "quantity": 1} for key in "AABB--"],
    )
    feed = create_df(
        spark,
        "order_feed",
        [{"message_id": 1, "order_number": "B", "quantity": 2}, {"message_id": 2}],
    )

    merged = merge_feed(ledger.withColumn(KEY, nullif(KEY, lit("-"))), feed)

    assert Counter(collect_tuples(merged.select(KEY, "quantity"))) == {
        ("A", 1): 2,
        ("B", 2): 1,
        (None, 1): 2,
    }


def test_order_reports_share_single_scan(spark, tmp_path):
    write_table(
        tmp_path,
        "order_ledger",
        [{"order_number": f"A{i}", "quantity": 1} for i in range(5000)],
    )
    store = Store(spark)

    with traffic(spark) as metrics, store.update():
        analysis.save_order_reports(store, read_table(spark, tmp_path, "order_ledger"))

    assert 5000 <= metrics["read"] < 1.1 * 5000


@pytest.mark.parametrize("data_dir", ["odd", "empty"], indirect=True)
def test_saved_reports_match_direct_computation_with_nulls_and_duplicates(
    spark, data_dir
):
    ledger = read_table(spark, data_dir, "order_ledger")
    store = Store(spark)
    orders = ledger.union(ledger.filter("quantity % 2 = 0"))

    with store.update():
        analysis.save_order_reports(store, orders)

    for name, report in analysis.ORDER_REPORTS.items():
        expected = report(orders)
        expected_records = [
            row[0]
            for row in collect_tuples(
                expected.select(format_csv_record(expected.schema))
            )
        ]
        _, *saved_lines = "".join(read_csv_texts(store.folder(name))).splitlines()
        assert store[name].schema == expected.schema
        assert Counter(saved_lines) == Counter("\n".join(expected_records).splitlines())


@pytest.mark.usefixtures("tables_are_large")
def test_feed_too_large_to_broadcast_scans_published_orders_at_most_twice(
    spark, tmp_path
):
    ledger, feed = make_sparse_corrections(spark, 5000)
    consolidate_orders(
        ledger.limit(0), create_df(spark, "order_csv_lines", []), ledger, str(tmp_path)
    )

    with settings(spark, {SMALL_TABLE_SETTING: "6000"}), traffic(spark) as metrics:
        published = apply_feed(feed, str(tmp_path))

    assert dict(collect_tuples(published.groupBy("source").count())) == {
        "ledger": 4950,
        "feed": 50,
    }
    assert metrics["read"] < 2.3 * 5000


@pytest.mark.parametrize("small_bytes", [0, 500, 1 << 20])
def test_incremental_merge_into_large_table_handles_duplicates_null_keys_and_stale_rows(
    spark, tmp_path, monkeypatch, small_bytes
):
    def create_feed(*messages):
        return create_df(
            spark,
            "order_feed",
            [{"message_id": i, KEY: key, "quantity": i} for i, key in messages],
        )

    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 1)
    ledger = create_df(
        spark, "order_ledger", [{KEY: key} for key in "AABBC--"]
    ).withColumn(KEY, nullif(KEY, lit("-")))
    merge_feed(ledger, create_feed((5, "C")), str(tmp_path))

    with settings(spark, {SMALL_TABLE_SETTING: str(small_bytes)}):
        merged = merge_feed(
            ledger,
            create_feed((1, "B"), (1, "B"), (2, "C"), (3, None), (4, "")),
            str(tmp_path),
        )

    expected = {("A", None): 2, ("B", 1): 1, ("C", 5): 1, ("", 4): 1, (None, None): 2}
    assert Counter(collect_tuples(merged.select(KEY, "quantity"))) == expected


@pytest.mark.usefixtures("tables_are_large")
def test_version_history_looks_up_key_ranges_once_for_large_feed(spark, monkeypatch):
    lookup_spy = create_autospec(
        keyed.KeyedTable._ranges_with_keys,
        side_effect=keyed.KeyedTable._ranges_with_keys,
    )
    monkeypatch.setattr(keyed.KeyedTable, "_ranges_with_keys", lookup_spy)

    with settings(spark, {SMALL_TABLE_SETTING: "6000"}), traffic(spark) as metrics:
        versions = update_versions(*make_sparse_corrections(spark, 5000))

    assert dict(collect_tuples(versions.groupBy("is_current").count())) == {
        True: 5000,
        False: 50,
    }
    assert lookup_spy.call_count == 1
    assert metrics["written"] <= 2 * 5000 + 10 * 50


@pytest.mark.parametrize("small_bytes", [0, 400, 1 << 20])
def test_version_history_handles_duplicates_and_null_keys_in_large_table(
    spark, monkeypatch, small_bytes
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 1)
    ledger = create_df(
        spark, "order_ledger", [{KEY: key} for key in "AABBC--"]
    ).withColumn(KEY, nullif(KEY, lit("-")))
    messages = [(1, "B", 7), (1, "B", 7), (2, "C", None), (3, None, 7), (4, "", 7)]
    feed = create_df(
        spark,
        "order_feed",
        [{"message_id": i, KEY: key, "quantity": qty} for i, key, qty in messages],
    )

    with settings(spark, {SMALL_TABLE_SETTING: str(small_bytes)}):
        versions = update_versions(ledger, feed)

    expected = {
        ("A", 1): 2,
        ("B", 1): 1,
        ("B", 2): 1,
        ("C", 1): 1,
        ("", 1): 1,
        (None, 1): 2,
    }
    assert Counter(collect_tuples(versions.select(KEY, "version_no"))) == expected
