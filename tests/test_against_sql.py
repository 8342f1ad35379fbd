"""Check that queries with a DuckDB SQL equivalent match it in column names, types and rows."""

import pytest

from ledgermark.catalog import QUERIES, get_equivalent_sql
from tests.support import assert_matches_sql, settings

QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]

SORTED_REPORTS = {
    "wholesale_monthly_revenue",
    "warehouse_revenue",
    "product_line_revenue",
    "quantity_extremes_by_warehouse",
    "client_distribution",
    "payment_distribution",
    "monthly_revenue_trend",
    "score_by_study_hours",
    "score_by_study_band",
    "exam_leaderboard",
    "score_by_tutoring",
    "stream_exam_leaderboard",
}

SIZE_DEPENDENT_QUERIES = [
    "volume_vs_revenue",
    "extreme_orders_by_warehouse",
    "order_value_rank",
    "warehouse_revenue_concentration",
    "order_label_variants",
    "resent_exam_files",
    "exam_rank_all",
    "exam_percentile_by_school_type",
    "score_by_attendance_and_sleep",
    "high_score_combinations",
    "order_key_violations",
    "feed_ledger_differences",
    "load_orders",
    "export_orders_csv",
    "run_student_analysis",
    "merge_order_feed",
    "refresh_monthly_revenue",
    "order_version_history",
    "customer_value_scores",
]

CONFIG_SENSITIVE_QUERIES = [
    "monthly_revenue_trend",
    "missing_periods",
    "validate_order_columns",
    "export_orders_csv",
    "score_by_tutoring",
    "customer_cohort_retention",
    "stream_hourly_payment_mix",
    "stream_sales_gaps",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), name, data_dir, in_order=name in SORTED_REPORTS
    )


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_QUERIES)
def test_result_does_not_depend_on_time_zone_or_ansi_mode(spark, name, odd_dir):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_query_matches_sql(spark, name, odd_dir)
