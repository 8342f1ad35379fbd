"""Test that CSV exports preserve row order, nulls, whitespace and decimal scale, and round-trip losslessly."""

from datetime import date
from decimal import Decimal

import pytest

from ledgermark.catalog import get_equivalent_sql
from ledgermark.plans.queries import export_orders_csv
from ledgermark.schemas import TABLE_SCHEMAS
from ledgermark.sources.export import format_csv_header, read_csv, write_csv
from ledgermark.sources.tables import create_local_df, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    read_csv_texts,
    run_sql,
    settings,
    traffic,
    collect_tuples,
)


def test_csv_format(spark, tmp_path):
    rows = [
        ("June     ", date(2021, 6, 1), Decimal("3325.00"), 7, 0.1 + 0.2),
        ('17", "NULL"', None, Decimal("-0.05"), None, 78.0),
        ("", None, None, -1, None),
        (None, None, None, None, None),
    ]
    report_df = create_local_df(
        spark,
        rows,
        "text string, day date, money decimal(18,2), units int, mean double",
    )

    write_csv(report_df.coalesce(1), str(tmp_path / "report"))

    assert read_csv_texts(tmp_path / "report") == [
        '"text","day","money","units","mean"\n'
        '"June     ","2021-06-01",3325.00,7,0.30000000000000004\n'
        '"17"", ""NULL""",NULL,-0.05,NULL,78.0\n'
        '"",NULL,NULL,-1,NULL\n'
        "NULL,NULL,NULL,NULL,NULL\n"
    ]


def test_empty_report_writes_header_only(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path / "report"))

    assert read_csv_texts(tmp_path / "report") == ['"id"\n']


@pytest.mark.parametrize("table", ["order_ledger", "exam_records"])
def test_edge_case_values_round_trip(spark, odd_dir, tmp_path, table):
    df = read_table(spark, odd_dir, table)

    write_csv(df, str(tmp_path / "export"))

    assert_same_table(
        read_csv(spark, str(tmp_path / "export"), df.schema).toArrow(), df.toArrow()
    )


@pytest.mark.parametrize("data_dir", ["tiny", "odd"], indirect=True)
def test_export_is_globally_sorted_across_part_files(spark, data_dir, tmp_path):
    split_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "3k",
    }
    with settings(spark, split_conf):
        assert_matches_sql(
            export_orders_csv(spark, data_dir, str(tmp_path)),
            "export_orders_csv",
            data_dir,
        )

    header = format_csv_header(TABLE_SCHEMAS["order_ledger"]) + "\n"
    texts = read_csv_texts(tmp_path / "order_ledger")
    records = (
        run_sql(data_dir, get_equivalent_sql("export_orders_csv"))
        .sort_by("row_no")["csv_line"]
        .to_pylist()
    )
    assert len(texts) > 1
    assert all(text.startswith(header) for text in texts)
    assert "".join(text.removeprefix(header) for text in texts) == "".join(
        f"{record}\n" for record in records
    )


@pytest.mark.parametrize("one_header", [True, False])
def test_headers_when_first_partition_is_empty(spark, tmp_path, one_header):
    df = spark.range(6, numPartitions=3).filter("id > 2")

    write_csv(df, str(tmp_path / "report"), one_header)

    header = "" if one_header else '"id"\n'
    assert read_csv_texts(tmp_path / "report") == [
        '"id"\n',
        f"{header}3\n",
        f"{header}4\n5\n",
    ]
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "report"), df.schema, one_header)
    ) == [(3,), (4,), (5,)]


def test_export_overwrites_previous_output_and_writes_rows_once(
    spark, tiny_dir, odd_dir, tmp_path
):
    ledger = read_table(spark, tiny_dir, "order_ledger")
    export_orders_csv(spark, odd_dir, str(tmp_path))

    with traffic(spark) as metrics:
        exported_count = len(
            export_orders_csv(spark, tiny_dir, str(tmp_path)).collect()
        )

    assert metrics["written"] == exported_count
    assert_same_table(
        read_csv(spark, str(tmp_path / "order_ledger"), ledger.schema).toArrow(),
        ledger.toArrow(),
    )
