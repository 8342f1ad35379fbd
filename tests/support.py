"""Test helpers for building input tables and comparing results."""

import itertools
import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermark.catalog import get_equivalent_sql
from ledgermark.schemas import TABLE_SCHEMAS

_CONVERSIONS = {
    "order_date": date.fromisoformat,
    "unit_price": Decimal,
    "total": Decimal,
    "payment_fee": Decimal,
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. Omitted columns are null; dates and decimals may be given as strings."""
    typed_rows = [
        {
            key: _CONVERSIONS.get(key, str)(value) if isinstance(value, str) else value
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(data_dir, table_name, rows, files=1):
    """Append rows to a Parquet table in ``data_dir``, distributed round-robin across ``files`` new files."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    offset = len(list(table_dir.iterdir()))
    for i in range(files):
        pq.write_table(
            create_arrow_table(table_name, rows[i::files]),
            table_dir / f"part-{offset + i:03d}.parquet",
        )


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_pandas(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas()


def collect_tuples(rows):
    return [tuple(row) for row in rows.collect()]


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            if (
                re.search(rf"\b{table_name}\b", sql)
                and (Path(data_dir) / f"{table_name}.parquet").exists()
            ):
                conn.from_arrow(
                    pq.read_table(Path(data_dir) / f"{table_name}.parquet")
                ).create(table_name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, query_name, data_dir, in_order=False):
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, get_equivalent_sql(query_name)), in_order
    )


def assert_same_table(actual, expected, in_order=False):
    """Assert that column names, types and rows match, comparing doubles with a small tolerance."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    if not in_order:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_csv_texts(directory):
    """Return the contents of every CSV part file under a directory, sorted by path."""
    return [
        file.read_bytes().decode() for file in sorted(Path(directory).rglob("part-*"))
    ]


@contextmanager
def traffic(spark):
    """Collect input, output and shuffle write record counts for the stages run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
            metrics.update(shuffled=stage.shuffleWriteRecords())


def fail_on_nth_call(patch, target, function_name, n):
    """Patch a function to raise on its nth call, simulating an application crash at that point."""
    original = getattr(target, function_name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    patch.setattr(target, function_name, failing_wrapper)


def _normalize_types(table):
    fields = [
        pa.field(
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
