"""Test warehouse clustering against brute-force distances, and the forecast against a seasonal naive baseline."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgermark.catalog import get_equivalent_sql
from ledgermark.operators.clustering import _assign_initial_clusters
from ledgermark.orders import forecast, models, queries
from ledgermark.sources.tables import create_local_df, read_table
from tests.support import assert_same_table, create_df, read_rows, run_sql

CUT_OFF = date(2020, 10, 1)


def assert_valid_segments(segments, orders):
    counts = Counter(
        (order.get("warehouse"), order.get("product_line")) for order in orders
    )
    product_lines = {line for _, line in counts}
    assert Counter(row.warehouse for row in segments) == Counter(
        {warehouse for warehouse, _ in counts}
    )
    crosstab = np.array(
        [[counts[row.warehouse, line] for line in product_lines] for row in segments]
    )
    assert [row.order_count for row in segments] == crosstab.sum(axis=1).tolist()

    shares = crosstab / crosstab.sum(axis=1, keepdims=True)
    labels = np.array([row.segment for row in segments])
    assert set(labels) == set(range(1, min(4, len(np.unique(shares, axis=0))) + 1))
    segment_counts = np.array(
        [crosstab[labels == label].sum(axis=0) for label in sorted(set(labels))]
    )
    assert segment_counts.sum(axis=1).tolist() == sorted(
        segment_counts.sum(axis=1), reverse=True
    )
    distances = np.linalg.norm(
        shares[:, None] - segment_counts / segment_counts.sum(axis=1, keepdims=True),
        axis=2,
    )
    assert (
        distances[np.arange(len(shares)), labels - 1] <= distances.min(axis=1) + 0.001
    ).all()


def build_orders(**lines_by_warehouse):
    return [
        {"warehouse": name, "product_line": line}
        for name, lines in lines_by_warehouse.items()
        for line in lines
    ]


def read_monthly_revenue(data_dir):
    rows = run_sql(data_dir, get_equivalent_sql("history_months")).to_pylist()
    return {
        (row["warehouse"], row["product_line"], row["month_start"]): row["net_revenue"]
        or 0
        for row in rows
    }


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_warehouses_are_assigned_to_nearest_centroid(spark, data_dir):
    assert_valid_segments(
        queries.warehouse_segments(spark, data_dir).collect(),
        read_rows(data_dir, "order_ledger"),
    )


@pytest.mark.parametrize(
    "orders",
    [
        build_orders(only="a"),
        build_orders(small="ab", large="aaabbb", other="c"),
        build_orders(huge="a" * 5000, p="b", q="c", r="d", s="bbc", t="e", u="b"),
    ],
    ids=["one warehouse", "two distinct mixes", "mixes that differ only in rare lines"],
)
def test_segments_with_few_or_skewed_product_mixes(spark, orders):
    assert_valid_segments(
        models.warehouse_segments(create_df(spark, "order_ledger", orders)).collect(),
        orders,
    )


def test_initial_clustering_separates_warehouses_by_rare_product_lines(spark):
    common = [(name, f"line {line}", 2) for name in "abcd" for line in range(300)]
    rare = [("a", "x", 1), ("b", "x", 1), ("c", "y", 1), ("d", "y", 1)]
    counts_df = create_local_df(
        spark, common + rare, "warehouse string, line string, rows bigint"
    )

    labels = {
        row.warehouse: row.cluster
        for row in _assign_initial_clusters(
            counts_df, "warehouse", "line", 2, 1e-6
        ).collect()
    }

    assert labels["a"] == labels["b"] != labels["c"] == labels["d"]


@pytest.mark.parametrize("data_dir", ["tiny", "sample", "odd"], indirect=True)
def test_forecast_covers_every_series_and_beats_seasonal_naive_baseline(
    spark, data_dir
):
    revenue = read_monthly_revenue(data_dir)
    series = {
        (warehouse, line) for warehouse, line, month in revenue if month < CUT_OFF
    }
    expected_keys = [
        (*key, date(2020, month, 1)) for key in series for month in (10, 11, 12)
    ]

    rows = queries.revenue_forecast(spark, data_dir).collect()

    assert Counter(tuple(row[:4]) for row in rows) == Counter(
        (*key, revenue.get(key, 0)) for key in expected_keys
    )
    squared_error = sum(
        (row.forecast_revenue - float(row.actual_revenue)) ** 2 for row in rows
    )
    baseline = [
        revenue.get((*row[:2], row.month_start.replace(year=2019)), 0) for row in rows
    ]
    assert squared_error < sum(
        (prediction - row.actual_revenue) ** 2
        for prediction, row in zip(baseline, rows)
    )


def test_forecast_ignores_orders_on_or_after_cutoff(spark, tiny_dir):
    history = read_table(spark, tiny_dir, "order_history")
    full_forecast, truncated_forecast = (
        forecast.revenue_forecast(orders).drop("actual_revenue").toArrow()
        for orders in (history, history.filter(col("order_date") < CUT_OFF))
    )
    assert_same_table(truncated_forecast, full_forecast)


def test_forecast_captures_seasonality_growth_and_warehouse_closure(spark):
    def get_monthly_total(index):
        return Decimal(100 * 1.01**index * (3 if index % 12 == 11 else 1)).quantize(
            Decimal("0.01")
        )

    orders = [
        {
            "warehouse": name,
            "order_date": date(2018 + index // 12, index % 12 + 1, 5),
            "total": get_monthly_total(index),
        }
        for name, months in (("Open", 36), ("Closed", 12))
        for index in range(months)
    ]
    history = create_df(
        spark, "order_history", [order | {"payment_fee": "0"} for order in orders]
    )

    for row in forecast.revenue_forecast(history).collect():
        assert row.forecast_revenue == pytest.approx(
            float(row.actual_revenue), rel=0.01, abs=2
        )


def test_oldest_months_contribute_to_seasonality(spark):
    dates = [date(2015 + index // 12, index % 12 + 1, 5) for index in range(69)]
    orders = [{"order_date": day, "total": "100", "payment_fee": "0"} for day in dates]
    orders[dates.index(date(2015, 11, 5))]["total"] = "900"

    rows = (
        forecast.revenue_forecast(create_df(spark, "order_history", orders))
        .orderBy("month_start")
        .collect()
    )

    assert rows[1].forecast_revenue > 1.2 * rows[0].forecast_revenue


def test_forecast_with_short_history_ignores_outlier_date(spark):
    dates = [date(1, 1, 1), *(date(2020, month, 5) for month in range(6, 10))]
    history = create_df(
        spark,
        "order_history",
        [{"order_date": day, "total": "100", "payment_fee": "0"} for day in dates],
    )

    forecasts = [
        row.forecast_revenue for row in forecast.revenue_forecast(history).collect()
    ]

    assert forecasts == pytest.approx([100] * 3)


@pytest.mark.parametrize(
    "query", [queries.warehouse_segments, queries.revenue_forecast]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
