"""Tests that retrying partially completed tasks, as after executor loss, does not change results."""

import pytest
from pyspark import TaskContext

from ledgermark.orders.insights import order_value_rank
from ledgermark.plans.loading import write_orders
from ledgermark.plans.revenue_summary import refresh_monthly_revenue
from ledgermark.sources.export import read_csv, write_csv
from ledgermark.sources.store import Store
from ledgermark.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_table


@pytest.fixture
def unreliable(spark, odd_dir):
    """Yield a table reader whose scan tasks fail on their first attempt, after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    def read_with_failures(table_name):
        df = read_table(spark, odd_dir, table_name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    spark.sparkContext.setLogLevel("OFF")
    yield read_with_failures
    spark.sparkContext.setLogLevel("ERROR")


def test_load_tolerates_task_retries(spark, unreliable, odd_dir):
    store = Store(spark)
    with store.update():
        write_orders(store, unreliable("order_csv_lines"))

    assert_matches_sql(store.read("orders"), "load_orders", odd_dir)


def test_summary_refresh_tolerates_task_retries(unreliable, odd_dir):
    summary_df = refresh_monthly_revenue(
        unreliable("order_ledger"), unreliable("order_feed")
    )
    assert_matches_sql(summary_df, "refresh_monthly_revenue", odd_dir)


def test_export_tolerates_task_retries(spark, unreliable, odd_dir, tmp_path):
    ledger_df = read_table(spark, odd_dir, "order_ledger")

    write_csv(unreliable("order_ledger"), str(tmp_path / "export"))

    assert_same_table(
        read_csv(spark, str(tmp_path / "export"), ledger_df.schema).toArrow(),
        ledger_df.toArrow(),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_range_partitioned_rank_tolerates_task_retries(unreliable, odd_dir):
    assert_matches_sql(
        order_value_rank(unreliable("order_ledger")), "order_value_rank", odd_dir
    )
