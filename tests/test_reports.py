"""Tests for the business rules of the standard reports, using inputs small enough to verify by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermark.functions.labels import Band
from ledgermark.orders import reports as order_reports
from ledgermark.orders.revenue import ReportMonths
from ledgermark.sources.tables import read_table
from ledgermark.students import reports as student_reports
from tests.support import create_df, collect_tuples

DEFAULT_ORDER = {
    "warehouse": "North",
    "product_line": "Brakes",
    "client_type": "Wholesale",
    "payment_fee": "0",
}


@pytest.fixture
def orders(spark):
    """Return a factory that builds an orders DataFrame from a list of values per column."""

    def build_df(**columns):
        rows = [
            DEFAULT_ORDER | dict(zip(columns, values))
            for values in zip(*columns.values(), strict=True)
        ]
        return create_df(spark, "order_ledger", rows)

    return build_df


@pytest.fixture
def students(spark):
    def build_df(**columns):
        return create_df(
            spark,
            "exam_records",
            [dict(zip(columns, values)) for values in zip(*columns.values())],
        )

    return build_df


@pytest.mark.parametrize(
    ("totals", "fees", "fee_mode", "revenue"),
    [
        (["200"], ["0.03"], "subtract", Decimal("199.97")),
        (["200"], ["0.03"], "rate", Decimal("194.00")),
        (["0.15"] * 3, ["0.03"] * 3, "rate", Decimal("0.44")),
        (["100", "50"], [None, "0.01"], "subtract", Decimal("149.99")),
        (["100", "50"], [None, None], "subtract", None),
    ],
)
def test_net_revenue(orders, totals, fees, fee_mode, revenue):
    report_df = order_reports.warehouse_revenue(
        orders(total=totals, payment_fee=fees), fee_mode
    )
    assert collect_tuples(report_df) == [("North", revenue)]


def test_unknown_fee_mode_raises(orders):
    with pytest.raises(ValueError, match="fee_mode"):
        order_reports.warehouse_revenue(orders(total=["1"]), "percent")


def test_amounts_may_exceed_declared_precision(orders):
    orders_df = orders(total=["9999.99"] * 2).withColumn(
        "total", (col("total") * 10**9).cast("decimal(18,2)")
    )
    assert (
        order_reports.warehouse_revenue(orders_df).first().net_revenue
        == 19_999_980_000_000
    )


def test_dates_outside_june_and_july_default_to_august(orders):
    orders_df = orders(
        order_date=["2019-06-30", "2021-07-01", "2021-01-15", None],
        total=["1", "2", "4", "8"],
    )

    default_df = order_reports.wholesale_monthly_revenue(orders_df).select(
        "month", "net_revenue"
    )
    custom_df = order_reports.wholesale_monthly_revenue(
        orders_df, months=ReportMonths({1: "January"}, "Other")
    )

    assert collect_tuples(default_df) == [("August", 12), ("July", 2), ("June", 1)]
    assert collect_tuples(custom_df.select("month", "net_revenue")) == [
        ("January", 4),
        ("Other", 11),
    ]


def test_trend_merges_years_skips_missing_months_and_pads_month_names(orders):
    orders_df = orders(
        order_date=["2021-05-01", "2022-05-01", "2021-09-01", None],
        total=["4", "6", "25", "1"],
    )

    trend_df = order_reports.monthly_revenue_trend(orders_df).drop(
        "warehouse", "product_line"
    )

    assert collect_tuples(trend_df) == [
        ("May      ", 10, None, None),
        ("September", 25, 10, 15),
        (None, 1, 25, -24),
    ]


def test_rankings_keep_ties(orders):
    orders_df = orders(
        product_line=list("abcdef"), total=["50", "40", "30", "30", "20", "20"]
    )

    top_df = order_reports.top_lines_by_warehouse(orders_df).select(
        "product_line", "rank_product"
    )
    worst_df = order_reports.worst_lines_by_warehouse(orders_df).select("product_line")

    assert dict(collect_tuples(top_df)) == {"a": 1, "b": 2, "c": 3, "d": 3}
    assert sorted(collect_tuples(worst_df)) == [("e",), ("f",)]


def test_most_ordered_line_breaks_ties_by_name(orders):
    orders_df = orders(product_line=[None, "b", "a"], quantity=[5, 5, 5])
    assert collect_tuples(order_reports.most_ordered_line(orders_df)) == [("a", 5)]


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        (["1.00", "1.01"], "1.01"),
        (["-1.00", "-1.01"], "-1.01"),
        (["100"] + ["0"] * 20000, "0"),
    ],
)
def test_single_product_line_appears_once_without_double_rounding_mean_price(
    orders, prices, mean
):
    report_df = order_reports.quantity_extremes_by_warehouse(orders(unit_price=prices))
    assert collect_tuples(report_df.select("average_price", "highest_ranking")) == [
        (Decimal(mean), 1)
    ]


def test_null_client_type_is_listed_with_zero_count(orders):
    report_df = order_reports.client_distribution(
        orders(client_type=[None, None, "Retail"])
    )
    assert collect_tuples(report_df) == [("North", "Retail", 1), ("North", None, 0)]


def test_totals_reconcile_across_reports(spark, tiny_dir):
    ledger_df = read_table(spark, tiny_dir, "order_ledger").dropna().repartition(5)

    def sum_column(report_fn, column):
        return report_fn(ledger_df).agg(F.sum(column)).first()[0]

    revenue = sum_column(order_reports.warehouse_revenue, "net_revenue")
    assert sum_column(order_reports.product_line_revenue, "net_revenue") == revenue
    assert sum_column(order_reports.monthly_revenue_trend, "net_revenue") == revenue
    assert (
        sum_column(order_reports.client_distribution, "number_of_orders")
        == ledger_df.count()
    )
    assert (
        sum_column(order_reports.payment_distribution, "number_of_orders")
        == ledger_df.count()
    )


def test_study_hours_report_uses_exclusive_threshold_and_case_sensitive_label(students):
    labels = ["Yes", "Yes", "yes"]
    students_df = students(
        hours_studied=[10, 11, 11],
        extracurricular_activities=labels,
        exam_score=[1, 2, 4],
    )
    assert collect_tuples(student_reports.score_by_study_hours(students_df)) == [
        (11, 2)
    ]


def test_unmatched_hours_fall_back_to_last_study_band(students):
    students_df = students(
        hours_studied=[1, 5, 6, 10, 11, 15, 16, 0, None],
        exam_score=[1, 3, 3, 5, 5, 7, 7, 8, 12],
    )

    default_df = student_reports.score_by_study_band(students_df)
    custom_df = student_reports.score_by_study_band(
        students_df, [Band(1, 10, "few")], "other"
    )

    assert collect_tuples(default_df) == [
        ("16+ hours", 9),
        ("11-15 hours", 6),
        ("6-10 hours", 4),
        ("1-5 hours", 2),
    ]
    assert collect_tuples(custom_df) == [("other", 7.8), ("few", 3)]


def test_leaderboard_limits_rows_uses_dense_rank_and_omits_scores(students):
    students_df = students(
        exam_score=[70, 80, 80, 90, 90, math.nan, None],
        hours_studied=[7, 6, 5, 4, 3, 2, 1],
    )

    leaderboard_df = student_reports.exam_leaderboard(students_df, k=5)

    assert "exam_score" not in leaderboard_df.columns
    assert collect_tuples(leaderboard_df.select("hours_studied", "exam_rank")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 4),
    ]


def test_tutoring_mean_is_exact_and_ignores_non_finite_scores(students):
    students_df = students(
        tutoring_sessions=[0, 0, 1, 1, 2],
        exam_score=[1.005, math.inf, 0.009999, 0, math.nan],
    )
    assert collect_tuples(student_reports.score_by_tutoring(students_df)) == [
        (2, None),
        (0, Decimal("1.01")),
        (1, 0),
    ]


def test_tutoring_mean_includes_finite_scores_of_any_magnitude(students):
    groups = [
        [70] * 99 + [1e16],
        [1.7e308, -1.7e308, 100],
        [2.0**70, -(2.0**69), -(2.0**69), -1],
        [1e16],
        [1e300, 1],
    ]
    sessions = [
        session_count for session_count, scores in enumerate(groups) for _ in scores
    ]

    means_df = student_reports.score_by_tutoring(
        students(tutoring_sessions=sessions, exam_score=sum(groups, []))
    )

    exact_means = {
        0: Decimal("100000000000069.30"),
        1: Decimal("33.33"),
        2: Decimal("-0.25"),
    }
    assert dict(collect_tuples(means_df)) == exact_means | {3: None, 4: None}
