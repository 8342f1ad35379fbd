"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from ledgermark.catalog import QUERIES
from ledgermark.orders.reports import STANDARD_REPORTS as ORDER_REPORTS
from ledgermark.students.reports import STANDARD_REPORTS as STUDENT_REPORTS


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    def explain(name, mode="simple"):
        QUERIES[name](spark, tiny_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan_text):
    """Return the operator names in a physical plan, ordered top-down to the scans."""
    return re.findall(r"[+:]- (\w+)", plan_text)


@pytest.mark.parametrize(
    "name", [report.__name__ for report in (*ORDER_REPORTS, *STUDENT_REPORTS)]
)
def test_standard_report_scans_once_and_reduces_before_first_shuffle(plan, name):
    operators = [
        op
        for op in extract_plan_operators(plan(name))
        if op not in ("Project", "Filter")
    ]

    assert operators.count("FileScan") == 1
    assert operators[-2] in ("HashAggregate", "TakeOrderedAndProject")
    assert not any("Join" in op or "Python" in op for op in operators)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("score_by_study_hours", "formatted")

    assert "EqualTo(extracurricular_activities,Yes)" in plan_text
    assert "GreaterThan(hours_studied,10)" in plan_text
    assert (
        "struct<hours_studied:int,extracurricular_activities:string,exam_score:double>"
        in plan_text
    )
    assert "EqualTo(client_type,Wholesale)" in plan(
        "wholesale_monthly_revenue", "formatted"
    )


@pytest.mark.parametrize(
    "name", ["exam_rank_all", "order_value_rank", "exam_percentile_by_school_type"]
)
def test_row_level_ranks_do_not_shuffle_input_rows(plan, name):
    operators = extract_plan_operators(plan(name))
    assert set(operators[: operators.index("FileScan")]) == {
        "Project",
        "BroadcastHashJoin",
    }


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["order_value_rank", "volume_vs_revenue", "feed_ledger_differences"]
)
def test_large_tables_avoid_broadcast_single_partition_and_cartesian_product(
    plan, name
):
    assert not re.search("Broadcast|SinglePartition|Cartesian", plan(name))


def test_partial_window_group_limit_runs_before_order_number_shuffle(plan):
    limit_below_shuffle = (
        r"Exchange hashpartitioning\(order_number.*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(limit_below_shuffle, plan("feed_ledger_differences"))
