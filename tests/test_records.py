"""Tests for exact validation and type conversion of CSV lines. The corrupt lines used here are synthetic."""

import math
import re
import sys
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, StringType

from ledgermark.plans.loading import validate_columns
from ledgermark.schemas import ORDER_COLUMNS, ORDER_FIELDS, Field
from ledgermark.sources import patterns
from ledgermark.sources.records import (
    extract_first_field,
    is_valid,
    parse_typed_records,
)
from tests.support import create_df, collect_tuples

SIGNS = st.sampled_from(["", "+", "-"])
ZEROS = st.sampled_from(["", "0", "000"])


def matches_range_pattern(data_type, text):
    return bool(re.fullmatch(patterns.in_range_pattern(data_type), text, re.ASCII))


def build_csv_lines_df(spark, raw_lines):
    rows = [
        {"line_id": n, "file_name": "f", "line_no": n + 2, "raw_line": line}
        for n, line in enumerate(raw_lines)
    ]
    return create_df(spark, "order_csv_lines", rows)


def is_valid_date(year, month, day):
    try:
        return bool(date(year, month, day))
    except ValueError:
        return False


def test_date_pattern_matches_only_valid_dates():
    candidates = [
        (year, month, day)
        for year in (0, 1, 2020, 2021)
        for month in range(14)
        for day in range(33)
    ]
    for ymd in candidates + [(year, 2, 29) for year in range(10000)]:
        assert matches_range_pattern(
            DateType(), "{:04}-{:02}-{:02}".format(*ymd)
        ) == is_valid_date(*ymd), ymd


@given(
    SIGNS,
    ZEROS,
    st.one_of(
        *[
            st.integers(max(2**31 - delta, 0), 2**31 + delta)
            for delta in (2, 1200, 10**11)
        ]
    ),
)
def test_int_pattern_matches_only_int32_range(sign, zeros, magnitude):
    text = f"{sign}{zeros}{magnitude}"
    assert matches_range_pattern(IntegerType(), text) == (-(2**31) <= int(text) < 2**31)


@given(
    SIGNS,
    ZEROS,
    st.sampled_from([0, 7, 999, 9998, 9999, 10000, 19999]),
    st.text("0459", max_size=5),
)
@settings(max_examples=1000)
def test_decimal_pattern_matches_only_values_in_range_after_rounding(
    sign, zeros, integer_part, fractional_part
):
    text = f"{sign}{zeros}{integer_part}.{fractional_part}".rstrip(".")
    assert matches_range_pattern(DecimalType(6, 2), text) == (
        abs(Decimal(text)) < Decimal("9999.995")
    )


@pytest.mark.parametrize(
    "size", [0, 10**308, int(sys.float_info.max), 18 * 10**307, 2**1024, 10**309]
)
def test_double_pattern_matches_only_finite_values(size):
    assert matches_range_pattern(DoubleType(), f"-0{size}.5") == math.isfinite(
        float(str(size))
    )


@given(
    st.lists(
        st.tuples(*[st.text('a", \t\r\\#%+\x00\uffff\U0001f3cd', max_size=4)] * 3),
        min_size=60,
    ),
    st.booleans(),
)
@settings(max_examples=8, deadline=None, database=None)
def test_text_round_trips_through_quoting_and_parsing(spark, records, quote_all):
    def quote_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set('",')
            else text
        )

    fields = [Field(name, StringType(), 4) for name in "abc"]
    lines_df = build_csv_lines_df(
        spark, [",".join(map(quote_field, record)) + "\r" for record in records]
    )

    parsed_df = (
        parse_typed_records(lines_df.filter(is_valid(fields)), fields)
        .orderBy("line_id")
        .select(extract_first_field(), *"abc")
    )

    assert collect_tuples(parsed_df) == [
        (record[0], *(text or None for text in record)) for record in records
    ]


def test_values_are_trimmed_rounded_and_cast(spark):
    line = (
        '"A""1", 2020-02-29 , North ,"","Seats, grips", +007 ,"-1.005",9999.994,NULL,\r'
    )

    (order,) = collect_tuples(
        parse_typed_records(build_csv_lines_df(spark, [line]), ORDER_FIELDS).select(
            *ORDER_COLUMNS
        )
    )

    assert order[:5] == ('A"1', date(2020, 2, 29), " North ", None, "Seats, grips")
    assert order[5:] == (7, Decimal("-1.01"), Decimal("9999.99"), "NULL", None)


def test_reports_all_validation_errors_per_line(spark):
    raw_lines = [
        "A,,,,,,,,,",
        '"",2021-02-29,Eleven long,,,2147483648,1e2,9999.995,, ',
        "A,,,,,,,,",
        'A,,"open,,,,,,,',
        'A,,in"side,,,,,,,',
        "\r",
    ]

    errors_df = validate_columns(
        build_csv_lines_df(spark, raw_lines), ORDER_FIELDS
    ).select("line_id", "column_name", "reason")

    assert set(collect_tuples(errors_df)) == {
        (1, "order_number", "missing_key"),
        (1, "order_date", "unparsable"),
        (1, "warehouse", "too_long"),
        (1, "quantity", "out_of_range"),
        (1, "unit_price", "unparsable"),
        (1, "total", "out_of_range"),
        (1, "payment_fee", "unparsable"),
        (2, None, "malformed"),
        (3, None, "malformed"),
        (4, None, "malformed"),
    }


def test_escaped_quotes_count_once_towards_max_length(spark):
    max_length_field = '"' + '""' * 10 + '"'
    lines_df = build_csv_lines_df(
        spark, [f"A,,{max_length_field},,,,,,,", f"B,,{max_length_field},,,many,,,,"]
    )

    errors_df = validate_columns(lines_df, ORDER_FIELDS).select(
        "line_id", "column_name", "reason"
    )

    assert collect_tuples(errors_df) == [(1, "quantity", "unparsable")]
