"""Test queries against hand-calculated results, including null and tie handling. All records are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgermark.catalog import QUERIES
from ledgermark.schemas import FACTORS
from tests.support import write_table

JUNE = "2021-06-01"
JULY = "2021-07-01"
AUGUST = "2021-08-01"
DEFAULT_ORDER = {
    "warehouse": "N",
    "product_line": "a",
    "client_type": "Wholesale",
    "payment_fee": "0",
    "file_name": "f",
}


def plain(value):
    """Normalize a value for comparison: format dates as ISO strings and round numbers to nine decimal places."""
    if isinstance(value, date):
        return value.isoformat()
    return (
        round(float(value), 9) + 0.0
        if isinstance(value, int | float | Decimal)
        else value
    )


@pytest.fixture
def given(tmp_path):
    def write_input_table(table, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        keyed_records = [
            {"order_number": f"K{key}", "line_id": key, "o_orderkey": key} | row
            for key, row in enumerate(records)
        ]
        write_table(tmp_path, table, [DEFAULT_ORDER | row for row in keyed_records])

    return write_input_table


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query_name, *expected_rows, where="true"):
        actual_rows = QUERIES[query_name](spark, str(tmp_path)).filter(where).collect()
        assert sorted(str([*map(plain, row)]) for row in actual_rows) == sorted(
            str([*map(plain, row)]) for row in expected_rows
        )

    return assert_query_result


def test_peak_wholesale_cell_keeps_ties_and_excludes_null_revenue_and_retail(
    given, expect
):
    given(
        "order_ledger",
        "product_line order_date client_type total payment_fee",
        ("a", JUNE, "Wholesale", "11", "1"),
        (None, None, "Wholesale", "10", "0"),
        ("b", JUNE, "Wholesale", "99", None),
        ("c", JUNE, "Retail", "99", "0"),
        ("a", JULY, "Wholesale", "9", "0"),
    )
    expect("peak_wholesale_cell", ("a", "June", "N", 10), (None, "August", "N", 10))


def test_ranks_product_lines_by_quantity_and_revenue(given, expect):
    orders = ("b", 4, "8"), (None, 4, "8"), ("c", 0, "-2"), ("d", None, None)
    given("order_ledger", "product_line quantity total", *orders)
    expect(
        "best_worst_ratio",
        ("line_revenue", "b", 8, "c", -2, -4),
        ("line_quantity", "b", 4, "c", 0, None),
        ("warehouse_revenue", "N", 14, "N", 14, 1),
    )
    expect(
        "volume_vs_revenue",
        ("b", 4, 8, 1, 1, 2),
        (None, 4, 8, 1, 1, 2),
        ("c", 0, -2, 3, 3, None),
        ("d", *[None] * 5),
    )


def test_category_shares_exclude_null_categories_and_flag_ties(given, expect):
    orders = (
        ("N", "R", "Cash"),
        ("N", "W", None),
        (None, "R", "Cash"),
        (None, "R", "Card"),
        ("N", None, "Card"),
    )
    given("order_ledger", "warehouse client_type payment", *orders)
    expect(
        "category_share",
        ("client_type_by_warehouse", "N", "R", 1, 1 / 2, 1 / 4, True),
        ("client_type_by_warehouse", "N", "W", 1, 1 / 2, 1 / 4, True),
        ("client_type_by_warehouse", None, "R", 2, 1, 1 / 2, True),
        ("payment_by_client_type", "R", "Cash", 2, 2 / 3, 1 / 2, True),
        ("payment_by_client_type", "R", "Card", 1, 1 / 3, 1 / 4, False),
        ("payment_by_client_type", None, "Card", 1, 1, 1 / 4, True),
    )


def test_rate_based_fees_are_rounded_after_aggregation(given, expect):
    given(
        "order_ledger",
        "order_date payment total payment_fee",
        (JUNE, "Card", "10.25", "0.03"),
        (JUNE, "Card", "10.25", "0.03"),
        (JULY, "Cash", "5", None),
        (None, None, None, "0.02"),
    )
    expect(
        "fees_by_payment",
        ("Card", 2, 0.06, 0.75, 0.62, 1),
        ("Cash", 1, *[None] * 4),
        (None, 1, 0.02, 0.25, None, None),
    )
    expect(
        "revenue_after_fee_rates",
        ("N", "a", "Wholesale", JUNE, 20.5, 20.44, 19.89, 0.55),
        ("N", "a", "Wholesale", JULY, 5, None, None, None),
        ("N", "a", "Wholesale", *[None] * 5),
    )


def test_rank_consistency_and_largest_movers_handle_missing_months(given, expect):
    given(
        "order_ledger",
        "product_line order_date total",
        *[("a", JUNE, "5"), ("a", JULY, "3"), ("a", AUGUST, "4")],
        *[("b", JUNE, "5"), ("b", AUGUST, "6")],
        *[("c", JUNE, "1"), ("c", JULY, None), ("c", AUGUST, "9")],
    )
    expect(
        "rank_consistency",
        ("N", "a", 3, 1, 3, 5 / 3),
        ("N", "b", 2, 1, 2, 1.5),
        ("N", "c", 2, 1, 3, 2),
    )
    expect(
        "largest_mover",
        ("N", JULY, "a", JUNE, -2),
        ("N", AUGUST, "a", JULY, 1),
        ("N", AUGUST, "b", JUNE, 1),
    )


def test_demand_index_includes_only_positive_quantities(given, expect):
    orders = (
        ("N", "a", 3),
        ("N", "b", 1),
        (None, "a", 1),
        ("N", "b", -5),
        ("S", "a", None),
    )
    given("order_ledger", "warehouse product_line quantity", *orders)
    expect(
        "line_demand_index",
        ("N", "a", 3, 0.75, 0.75, 0.9375),
        ("N", "b", 1, 0.25, 1, 1.25),
        (None, "a", 1, 1, 0.25, 1.25),
    )


def test_revenue_trends_compare_only_exact_prior_month_and_year(given, expect):
    orders = (
        ("2018-12-31", "4"),
        ("2019-01-01", "-2"),
        ("2019-12-05", "6"),
        ("2020-01-05", "1"),
        (None, "9"),
    )
    given("order_history", "order_date total", *orders)
    expect(
        "calendar_revenue_trend",
        ("N", "a", "2018-12-01", 4, None, None),
        ("N", "a", "2019-01-01", -2, 4, -6),
        ("N", "a", "2019-12-01", 6, None, None),
        ("N", "a", "2020-01-01", 1, 6, -5),
    )
    expect(
        "year_over_year_revenue",
        ("N", "a", "2018-12-01", 4, None, None, None),
        ("N", "a", "2019-01-01", -2, None, None, None),
        ("N", "a", "2019-12-01", 6, 4, 2, 0.5),
        ("N", "a", "2020-01-01", 1, -2, 3, None),
    )


def test_seasonal_index_fills_missing_months_with_zero(given, expect):
    orders = (
        ("a", "2019-01-09", 20),
        ("a", "2019-02-09", 6),
        (None, "2020-01-09", 0),
        ("a", "2022-01-01", None),
    )
    given("order_history", "product_line order_date quantity", *orders)
    expect(
        "seasonal_index",
        *[
            ("a", 1, 2, 10, 5),
            ("a", 2, 1, 6, 3),
            *(("a", month, 1, 0, 0) for month in range(3, 13)),
        ],
        *[
            (None, 1, 2, 0, None),
            *((None, month, 1, 0, None) for month in range(2, 13)),
        ],
    )


def test_rolling_window_spans_28_calendar_days_and_includes_totals_with_null_fees(
    given, expect
):
    orders = (
        ("2020-01-01", "10", "1"),
        ("2020-01-28", "5", None),
        ("2020-01-29", "3", "1"),
        (None, "7", "0"),
    )
    given("order_history", "order_date total payment_fee", *orders)
    expect(
        "rolling_daily_revenue",
        ("N", "a", "2020-01-01", 1, 9, 1, 9),
        ("N", "a", "2020-01-28", 1, None, 2, 14),
        ("N", "a", "2020-01-29", 1, 2, 2, 7),
    )


def test_volume_and_price_effects_require_consecutive_years_with_units_sold(
    given, expect
):
    given(
        "order_history",
        "product_line order_date quantity total",
        *[
            ("a", "2018-05-01", 8, "1"),
            ("a", "2019-05-01", 7, "2"),
            ("a", "2019-06-01", 5, None),
        ],
        *[
            ("a", "2020-05-01", 0, "3"),
            ("b", "2018-05-01", 1, "1"),
            ("b", "2020-05-01", 1, "1"),
        ],
    )
    expect("revenue_change_drivers", ("N", "a", 2019, 7, 2, 1, -0.13, 1.13))


def test_order_rule_audit_uses_inclusive_bounds_and_allows_nulls(given, expect):
    given(
        "order_ledger",
        "order_date client_type payment payment_fee quantity unit_price total",
        ("2021-08-31", "Retail", "Transfer", "0.01", -2, "5", "-10.02"),
        ("2021-09-01", "retail", "Cash", "0.03", 2, "5", "10.03"),
        (None, None, "Barter", "0.50", 2, None, "1"),
    )
    violated_rules = (
        "date_outside_period",
        "unknown_client_type",
        "wrong_fee",
        "wrong_total",
    )
    expect(
        "order_rule_audit",
        *(("K1", rule, "N") for rule in violated_rules),
        ("K2", "unknown_payment", "N"),
    )


def test_column_profile_compares_values_by_native_data_type(given, expect):
    given(
        "order_ledger",
        "quantity payment total",
        (10, "", "2"),
        (9, "", "10"),
        (None, "a", "10"),
    )
    expect(
        "order_column_profile",
        ("quantity", 1, 2, "9", "10", "9", 1),
        ("payment", 0, 2, "", "a", "", 2),
        ("total", 0, 2, "2.00", "10.00", "10.00", 2),
        ("order_date", 3, 0, None, None, None, 0),
        ("order_number", 0, 3, "K0", "K2", "K0", 1),
        where="column_name IN ('quantity', 'payment', 'total', 'order_date', 'order_number')",
    )


def test_key_violations_compare_unquoted_fields(given, expect):
    lines = (
        "A,header,,,,,,,,",
        "A,x,,,,,,,,",
        '"A","x",,,,,,,,""\r',
        "B,1,,,,,,,,",
        "B,2,,,,,,,,",
        "B,3",
        ",,,,,,,,,",
    )
    given("order_csv_lines", "line_no raw_line", *enumerate([*lines, "a,,,,,,,,,"], 1))
    expect("order_key_violations", ("A", 2, 1, 1), ("B", 2, 2, 3), (None, 1, 1, 6))


def test_feed_reconciliation_uses_latest_message_and_history_tracks_changes(
    given, expect
):
    given("order_ledger", "order_number total", ("A", "5"), ("B", None), ("C", "1"))
    messages = (
        (9, "A", "7", "S"),
        (2, "A", "5", "N"),
        (3, "B", None, "N"),
        (3, "B", None, "N"),
        (4, "D", "1", "N"),
    )
    given("order_feed", "message_id order_number total warehouse", *messages)
    expect(
        "feed_ledger_differences", ("A", 9, "warehouse,total", 2), ("B", 3, "", None)
    )
    expect(
        "order_version_history",
        (
            "A",
            None,
            "N",
            "Wholesale",
            "a",
            None,
            None,
            5,
            None,
            0,
            1,
            None,
            9,
            None,
            None,
            False,
        ),
        (
            "A",
            None,
            "S",
            "Wholesale",
            "a",
            None,
            None,
            7,
            None,
            0,
            2,
            9,
            None,
            None,
            None,
            True,
        ),
        where="order_number = 'A' OR version_no > 1",
    )


def test_busiest_series_require_at_least_half_a_percent_of_orders(given, expect):
    given("order_ledger", "warehouse", *[("N",)] * 992, *[(None,)] * 5, *[("S",)] * 3)
    expect("approx_busiest_series", ("N", "a", 992), (None, "a", 5))


def test_price_elasticity_handles_inverse_constant_and_single_price_demand(
    given, expect
):
    given(
        "order_ledger",
        "product_line unit_price quantity",
        *[("a", "1", 8), ("a", "2", 4), ("a", "4", 2), ("a", "0", 9), ("a", "3", -1)],
        *[("b", "1", 3), ("b", "7", 3), (None, "2", 1), (None, "2", 5)],
    )
    expected_fits = (
        ("a", 3, -1, math.log(8)),
        ("b", 2, 0, math.log(3)),
        (None, 2, None, None),
    )
    expect(
        "price_elasticity",
        *((product_line, "Wholesale", *fit) for product_line, *fit in expected_fits),
    )


def test_revenue_cube_distinguishes_subtotals_from_null_values(given, expect):
    given(
        "order_ledger",
        "warehouse order_date quantity total payment_fee",
        ("N", JUNE, 2, "5", "1"),
        (None, None, None, "3", None),
    )
    expect(
        "revenue_cube",
        (0, "N", "a", "Wholesale", JUNE, 1, 2, 4),
        (0, None, "a", "Wholesale", None, 1, None, None),
        (7, "N", None, None, None, 1, 2, 4),
        (7, None, None, None, None, 1, None, None),
        (15, None, None, None, None, 2, 2, 7),
        where="totalled_over IN (0, 7, 15)",
    )


def test_label_variants_map_to_most_frequent_spelling(given, expect):
    given(
        "order_ledger",
        "warehouse",
        *zip(["North", "North", "north ", "Ås", "Ås", "As", None]),
    )
    expect(
        "order_label_variants",
        ("warehouse", "north ", 1, "North", 2),
        ("warehouse", "Ås", 1, "Ås", 1),
    )


def test_abc_classification_uses_80_and_95_percent_thresholds(given, expect):
    given(
        "order_ledger",
        "warehouse total",
        ("x", "80"),
        ("y", "10"),
        (None, "5"),
        ("z", "5"),
        ("w", "-4"),
        ("v", None),
    )
    expect(
        "warehouse_revenue_concentration",
        *[
            ("x", 80, 1, 0.8, "A"),
            ("y", 10, 2, 0.9, "B"),
            ("z", 5, 3, 0.95, "B"),
            (None, 5, 4, 1, "C"),
        ],
    )


def test_top_students_profile_breaks_ties_by_attendance(given, expect):
    students = (
        *[(90, 80, 5)] * 29,
        (70, 60, None),
        (70, 99, 1),
        (70, math.nan, 40),
        (None, 1, 1),
        (math.inf, 1, 1),
    )
    given("exam_records", "exam_score attendance hours_studied", *students)
    null_factor_rows = (
        ("sleep_hours", 0, None, None),
        ("tutoring_sessions", 0, None, None),
    )
    expect(
        "top_students_profile",
        ("attendance", 30, 60, 80),
        ("hours_studied", 29, 5, 5),
        *null_factor_rows,
    )


def test_factor_level_scores_best_levels_and_impact_ranking(given, expect):
    students = (
        (60, "f", 7.9),
        (80, "f", -0.5),
        (70, "F", 7.0),
        (90, None, -1),
        (math.nan, "x", 3),
    )
    given("exam_records", "exam_score gender sleep_hours", *students)
    expect(
        "score_by_factor_level",
        *[
            ("gender", "f", 2, 70, 200**0.5),
            ("gender", "F", 1, 70, None),
            ("gender", None, 1, 90, None),
        ],
        *[("sleep_hours", "7", 2, 65, 50**0.5), ("sleep_hours", "-1", 2, 85, 50**0.5)],
        where="factor IN ('gender', 'sleep_hours')",
    )
    expect(
        "best_factor_level",
        ("gender", "f", 2, 70),
        ("gender", "F", 1, 70),
        ("sleep_hours", "-1", 2, 85),
    )
    null_factor_rows = (
        (factor, 0, 0, None, None)
        for factor in FACTORS
        if factor not in ("gender", "sleep_hours")
    )
    expect(
        "factor_impact_ranking",
        ("sleep_hours", 4, 2, 0.8, 1),
        ("gender", 3, 2, 0, 2),
        *null_factor_rows,
    )


def test_extracurricular_score_gap_requires_both_groups(given, expect):
    students = (
        (5, "Yes", 70),
        (1, "Yes", 76),
        (3, "No", 60),
        (3, "No", 68),
        (3, "yes", 1),
        (None, "No", 50),
    )
    given(
        "exam_records",
        "hours_studied extracurricular_activities exam_score",
        *students,
        (0, "Yes", math.nan),
    )
    expect(
        "extracurricular_score_gap",
        ("1-5 hours", 2, 2, 73, 64, 9, 5),
        ("16+ hours", 0, 1, None, 50, None, None),
    )


def test_tutoring_effect_uses_null_safe_matching(given, expect):
    students = (
        (0, 50, 60),
        (0, 54.9, 64),
        (1, 52, 70),
        (1, 55, 99),
        (2, 70, 80),
        (3, None, 80),
        (-1, 50, 0),
    )
    given("exam_records", "tutoring_sessions previous_scores exam_score", *students)
    expect("tutoring_effect_matched", (1, 2, 1, 8), (2, 1, 0, None))


def test_high_score_combinations_include_tied_top_students(given, expect):
    students = (
        (90, 89.9, 7.5),
        (90, 80, None),
        (50, 85, None),
        (50, math.nan, 7),
        (None, 80, 7),
    )
    given("exam_records", "exam_score attendance sleep_hours", *students)
    expect(
        "high_score_combinations",
        ("attendance=80", 1, 3, 2, 4 / 3),
        ("sleep_hours=7", 1, 2, 1, 1),
        ("attendance=80 & sleep_hours=7", 2, 1, 1, 2),
    )


def test_exam_audit_counts_duplicates_and_treats_nan_as_out_of_range(given, expect):
    given(
        "exam_records",
        "hours_studied attendance sleep_hours tutoring_sessions extracurricular_activities teacher_quality exam_score",
        (1, 100, 24, 0, "Yes", "low", 70),
        *[(0, math.nan, 0, -1, " No", "Low", 70)] * 2,
        (None, None, 24.5, None, None, None, math.inf),
    )
    violation_counts = {
        "hours_misbanded": 3,
        "attendance_range": 2,
        "tutoring_negative": 2,
        "extracurricular_label": 2,
    }
    violation_counts |= dict.fromkeys(
        ["sleep_range", "teacher_label", "score_missing", "repeated_row"], 1
    )
    expect(
        "exam_record_audit",
        *((rule, count, count / 4) for rule, count in violation_counts.items()),
    )


def test_score_cube_distinguishes_subtotals_from_null_values(given, expect):
    given(
        "exam_records",
        "school_type exam_score",
        ("Public", 60),
        ("Public", 70),
        (None, 95),
        ("Private", math.nan),
    )
    expect(
        "score_group_cube",
        *[
            (7, "Public", None, None, None, 2, 65),
            (7, *[None] * 4, 1, 95),
            (15, *[None] * 4, 3, 75),
        ],
        where="totalled_over IN (7, 15)",
    )


def test_marginal_returns_on_study_hours_are_computed_from_bucket_means(given, expect):
    students = (
        (0, 50),
        (4, 56),
        (12, 69),
        (12, 77),
        (17, 68),
        (169, 99),
        (-1, 0),
        (None, 0),
    )
    given("exam_records", "hours_studied exam_score", *students)
    expect(
        "study_hours_returns",
        (0, 2, 2, 53, None, None),
        (10, 2, 12, 73, 2, 0.5),
        (15, 1, 17, 68, -1, None),
    )


def test_flags_file_as_resent_when_half_its_records_match_earlier_files_by_line_number(
    given, expect
):
    lines_by_file = {
        "first": ["h", "x", "y"],
        "again": ["h", "x\r", "z"],
        "swapped": ["h", "y", "x"],
    }
    rows = [
        (file_name, *line)
        for file_name, raw_lines in lines_by_file.items()
        for line in enumerate(raw_lines, 1)
    ]
    given("exam_csv_lines", "file_name line_no raw_line", *rows)
    expect("resent_exam_files", ("again", 2, 1, 0.5))


def test_customer_value_scores_cohort_retention_and_product_affinity(given, expect):
    january = datetime(2020, 1, 31, 23, 59)
    march = datetime(2020, 3, 1)
    orders = (
        (1, january, 10.004),
        (1, march, math.nan),
        (2, january, 10.0),
        (3, march, -1.0),
        (None, march, 5.0),
    )
    given("orders", "o_custkey o_orderdate o_totalprice", *orders)
    given("part", "p_partkey p_name", (0, "a"), (1, "B"), (2, None))
    given(
        "lineitem",
        "l_orderkey l_partkey",
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 2),
        (4, 1),
    )
    expect(
        "customer_value_scores",
        (1, 2, "2020-03-01", 0, 10, 2, 4, 2),
        (2, 1, "2020-01-31", 30, 10, 1, 1, 2),
        (3, 1, "2020-03-01", 0, -1, 2, 1, 1),
    )
    expect(
        "customer_cohort_retention",
        ("2020-01-01", "2020-01-01", 0, 2, 2, 2, 1),
        ("2020-01-01", "2020-03-01", 2, 2, 1, 1, 0.5),
        ("2020-03-01", "2020-03-01", 0, 1, 1, 1, 1),
    )
    expect("customer_product_affinity", ("B", "a", 1, 1, 3, 1))
