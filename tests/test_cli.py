"""Test that each job type can be run from the CLI."""

import pytest

from ledgermark.catalog import QUERIES
from ledgermark.cli import main
from tests.support import read_csv_texts, write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "june.csv").write_text(
        "header\nA,2021-06-01,North,Retail,Brakes,2,5,10,Transfer,0.01\n"
    )
    return tmp_path / "inbox"


def test_list_describes_every_query(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list"))
    assert descriptions.keys() == QUERIES.keys()


def test_query_prints_or_saves_its_result(run, spark, tiny_dir, tmp_path):
    assert "total_ordered" in run("query", "most_ordered_line", tiny_dir)[1]

    run("query", "most_ordered_line", tiny_dir, "--csv", tmp_path / "csv")
    assert read_csv_texts(tmp_path / "csv")[0].startswith(
        '"product_line","total_ordered"\n'
    )

    stream_args = (
        "stream_exam_leaderboard",
        tiny_dir,
        "--store",
        tmp_path / "store",
        "--files-per-batch",
        1,
    )
    run("query", *stream_args, "--parquet", tmp_path / "parquet")
    assert spark.read.parquet(str(tmp_path / "parquet")).count() == 30


def test_sql_runs_ad_hoc_query(run, tmp_path):
    write_table(
        tmp_path,
        "order_ledger",
        [{"order_number": "A", "total": "1.50"}, {"order_number": "B", "total": "2"}],
    )

    assert "3.50" in run("sql", "SELECT sum(total) FROM order_ledger", tmp_path)[3]


@pytest.mark.parametrize("option", [("--store", "somewhere"), ("--every", "1 minute")])
def test_query_rejects_inapplicable_options(run, tiny_dir, option):
    with pytest.raises(SystemExit):
        run("query", "warehouse_revenue", tiny_dir, *option)


def test_analysis_prints_report_paths(run, inbox, tmp_path):
    stdout_lines = run("analyse-orders", inbox, tmp_path / "output")

    output_paths = dict(line.split("\t") for line in stdout_lines)
    (csv_text,) = read_csv_texts(output_paths["warehouse_revenue"])
    assert csv_text == '"warehouse","net_revenue"\n"North",9.99\n'
    assert run("outputs", tmp_path / "output") == stdout_lines
    assert run("outputs", tmp_path / "output", "--unused") == []


def test_watch_prints_load_summary_and_writes_readable_tables(run, inbox, tmp_path):
    assert any(
        "june.csv" in line for line in run("watch-orders", inbox, tmp_path / "output")
    )
    assert any("Brakes" in line for line in run("read", tmp_path / "output", "orders"))
    with pytest.raises(SystemExit):
        run("read", tmp_path / "output", "students")
