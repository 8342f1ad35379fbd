"""Test the generic operators against native Spark equivalents on skewed data, and on handwritten edge cases."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cume_dist,
    dense_rank,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    isnull,
    median,
    when,
)

from ledgermark.functions.numbers import format_as_integer, round_down
from ledgermark.operators import factors, joins, quantiles, ranking, trends
from ledgermark.operators.cumulative import value_counts
from ledgermark.operators.profile import profile_columns
from ledgermark.operators.sizing import SMALL_TABLE_SETTING, checkpoint_and_measure
from ledgermark.sources.tables import create_local_df
from tests.support import assert_same_table, settings, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share a value, half share a group, and both columns have nulls."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', nullif(string(id % 7), '3')) AS grp",
        "IF(id % 3 = 0, 999, nullif(pmod(hash(id), 900), 5)) AS value",
    )


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr(joins, "HOT_KEY_SHARE", 20)


@pytest.mark.usefixtures("either_size")
class TestAgainstPlainWindows:
    @pytest.mark.parametrize(("dense", "rank"), [(True, dense_rank), (False, F.rank)])
    def test_global_rank(self, skewed, dense, rank):
        expected = skewed.withColumn(
            "rank",
            rank().over(Window.orderBy(desc_nulls_first("value"))).cast("bigint"),
        )
        assert_same_table(
            ranking.with_global_rank(skewed, "value", dense=dense).toArrow(),
            expected.toArrow(),
        )

    def test_extreme_rows(self, skewed):
        window = Window.partitionBy("grp")
        flags = {
            "is_highest": F.rank().over(window.orderBy(desc("value"))) <= 5,
            "is_lowest": F.rank().over(window.orderBy("value")) <= 5,
        }
        expected = (
            skewed.dropna(subset="value")
            .withColumns(flags)
            .filter("is_highest OR is_lowest")
        )
        assert_same_table(
            ranking.get_extreme_rows(skewed, ["grp"], "value", 5).toArrow(),
            expected.toArrow(),
        )

    def test_median(self, skewed):
        expected = skewed.groupBy("grp").agg(median("value").alias("median"))
        actual = quantiles.compute_mean_and_median(skewed, ["grp"], "value").select(
            "grp", "median"
        )
        assert_same_table(actual.toArrow(), expected.toArrow())

    def test_percentile_with_null_as_most_frequent_value(self, skewed):
        df = skewed.withColumn("value", expr("nullif(value, 999)"))
        window = Window.partitionBy("grp", isnull("value")).orderBy("value")
        expected = df.withColumn(
            "standing", when(isnotnull("value"), cume_dist().over(window) * 100)
        )
        actual = quantiles.with_group_percentile(df, ["grp"], "value", "standing")
        assert_same_table(actual.toArrow(), expected.toArrow())

    def test_left_join_lookup_keeps_unmatched_rows(self, skewed):
        counts = value_counts(skewed.filter("value > 500"), ["value"])
        lookup = counts.reshaped(counts.rows.withColumn("twice", col("value") * 2))
        expected = skewed.withColumn("twice", expr("IF(value > 500, value * 2, NULL)"))
        assert_same_table(
            joins.join_lookup(skewed, lookup, ["value"], "frequency", "left").toArrow(),
            expected.toArrow(),
        )


@pytest.mark.parametrize(
    "key", ["id * 7919", "concat('K', id)", "repeat(string(id), 20)"]
)
def test_size_estimate_bounds_actual_broadcast_size(spark, key):
    keys = checkpoint_and_measure(spark.range(70_000).selectExpr(f"{key} AS key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_on(keys.rows, keys.join_side, ["key"], "left_anti")
        joined.collect()
    plan_node = joined._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "BroadcastExchange":
        plan_node = plan_node.children().last()
    broadcast_bytes = plan_node.metrics().apply("dataSize").value()

    for threshold, expected_is_small in (
        (broadcast_bytes, False),
        (2 * broadcast_bytes, True),
    ):
        with settings(spark, {SMALL_TABLE_SETTING: str(threshold)}):
            assert keys.is_small == expected_is_small


def test_size_estimate_accounts_for_string_length(spark):
    with settings(spark, {SMALL_TABLE_SETTING: "2000"}):
        assert checkpoint_and_measure(spark.range(10)).is_small
        assert not checkpoint_and_measure(
            spark.range(10).selectExpr("repeat('x', 200) AS text")
        ).is_small


def test_trend_patterns(spark):
    series = {
        "single": [5, None],
        "rising": [1, None, 2, 3],
        "falling": [3, 2],
        "rebound": [3, 1, 2],
        "fading": [1, 3, 2],
        "mixed": [1, 1, 2],
    }
    rows = [
        (name, period, value)
        for name, values in series.items()
        for period, value in enumerate(values)
    ]

    actual = trends.classify_trend(
        create_local_df(spark, rows, "name string, period int, v int"),
        ["name"],
        "period",
        "v",
    )

    assert {row.name: row.pattern for row in actual.collect()} == {
        name: name for name in series
    }
    assert {row.name for row in actual.filter("ends_at_peak").collect()} == {
        "single",
        "rising",
        "mixed",
    }


def test_missing_months_use_global_date_range(spark):
    rows = [("a", date(1969, 12, 31)), ("a", date(1970, 2, 1)), (None, None)]

    actual = trends.find_missing_months(
        create_local_df(spark, rows, "name string, day date"), ["name"], "day"
    )

    months = [date(1969, 12, 1), date(1970, 1, 1), date(1970, 2, 1)]
    assert set(collect_tuples(actual)) == {
        ("a", months[1]),
        *((None, month) for month in months),
    }


def test_association_of_constant_and_symmetric_factors(spark):
    rows = [(0.1, 0.1, 1.0, 0.7), (0.1, 0.2, 3.0, 0.3), (0.1, 0.3, 1.0, 0.7)] * 7
    df = create_local_df(
        spark, rows, "constant double, symmetric double, falling double, y double"
    )

    actual = factors.compute_associations(df, ["constant", "symmetric", "falling"], "y")

    assert collect_tuples(actual) == [
        ("constant", 21, None, None, "none"),
        ("symmetric", 21, 0, 0, "none"),
        ("falling", 21, pytest.approx(-0.2), pytest.approx(-1), "negative"),
    ]


def test_association_avoids_overflow_and_underflow(spark):
    rows = [(1.0, 3e-200, 2.0, 1.0), (2.0, 2e-200, 4.0, 2.0), (1e200, 1e-200, 6.0, 3.0)]
    df = create_local_df(
        spark, rows, "huge double, tiny double, usual double, y double"
    )

    assert collect_tuples(
        factors.compute_associations(df, ["huge", "tiny", "usual"], "y")
    ) == [
        (
            "huge",
            3,
            pytest.approx(1.5e-200, rel=1e-9, abs=0),
            pytest.approx(0.75**0.5),
            "positive",
        ),
        ("tiny", 3, pytest.approx(-1e200), pytest.approx(-1), "negative"),
        ("usual", 3, pytest.approx(0.5), pytest.approx(1), "positive"),
    ]


def test_round_down_handles_floating_point_edge_cases(spark):
    values = [-0.0, -1e-20, 29.999999999999996, 1e20, float("nan"), float("-inf"), None]

    df = create_local_df(spark, [(value,) for value in values], "x double")

    actual = [
        text
        for (text,) in collect_tuples(df.select(format_as_integer(round_down("x", 10))))
    ]
    assert actual == ["0", "-10", "20", "1" + "0" * 20, None, None, None]


def test_primary_key_optimization_does_not_change_profile(skewed):
    assert_same_table(
        profile_columns(skewed, primary_key="id").toArrow(),
        profile_columns(skewed).toArrow(),
    )
