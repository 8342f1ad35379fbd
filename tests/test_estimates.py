"""Check that approximate queries stay within their documented error bounds of the exact results."""

from collections import defaultdict
from datetime import UTC
from math import isfinite

import pytest

from ledgermark.orders import queries as orders
from ledgermark.schemas import TEXT_FACTORS
from ledgermark.students import queries as students
from tests.support import read_rows

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sample", "odd", "empty"], indirect=True
)


def assert_is_quantile(value, values, percentile, tolerance):
    assert value in values
    assert sum(other < value for other in values) * 100 <= (
        percentile + tolerance
    ) * len(values)
    assert sum(other <= value for other in values) * 100 >= (
        percentile - tolerance
    ) * len(values)


def test_approx_order_value_quantiles(spark, data_dir):
    totals = defaultdict(list)
    for order in read_rows(data_dir, "order_ledger"):
        if order["total"] is not None:
            totals[order["warehouse"], order["client_type"]].append(order["total"])

    quantiles_by_group = defaultdict(dict)
    for row in orders.approx_order_value_quantiles(spark, data_dir).collect():
        group = row.warehouse, row.client_type
        assert row.order_count == len(totals[group])
        assert_is_quantile(row.order_value, totals[group], row.percentile, 0.1)
        quantiles_by_group[group][row.percentile] = row.order_value

    assert quantiles_by_group.keys() == totals.keys()
    for quantiles in quantiles_by_group.values():
        assert [quantiles[percentile] for percentile in (25, 50, 75, 90, 99)] == sorted(
            quantiles.values()
        )


def test_approx_score_quartiles(spark, data_dir):
    scores = defaultdict(list)
    for student in read_rows(data_dir, "exam_records"):
        if student["exam_score"] is not None and isfinite(student["exam_score"]):
            for factor in TEXT_FACTORS:
                scores[factor, student[factor]].append(student["exam_score"])

    rows = students.approx_score_quartiles(spark, data_dir).collect()

    assert len(rows) == len(scores)
    for factor, level, student_count, *quartiles in rows:
        assert student_count == len(scores[factor, level])
        assert quartiles == sorted(quartiles)
        for percentile, value in zip((25, 50, 75), quartiles, strict=True):
            assert_is_quantile(value, scores[factor, level], percentile, 0.2)


def test_approx_distinct_orders(spark, data_dir):
    order_numbers = defaultdict(list)
    for message in read_rows(data_dir, "order_feed"):
        if message["order_number"] is not None:
            month = message["sent_at"] and message["sent_at"].astimezone(
                UTC
            ).date().replace(day=1)
            warehouse = message["warehouse"]
            for group in (
                ("warehouse_month", warehouse, month),
                ("warehouse", warehouse, None),
                ("all", None, None),
            ):
                order_numbers[group].append(message["order_number"])

    rows = orders.approx_distinct_orders(spark, data_dir).collect()

    assert len(rows) == len(order_numbers)
    for *group, message_count, estimate in rows:
        assert message_count == len(order_numbers[tuple(group)])
        assert estimate == pytest.approx(
            len(set(order_numbers[tuple(group)])), rel=0.05, abs=2
        )
