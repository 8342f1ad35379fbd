"""Read and write the CSV format used by reports.

Column names, strings and dates are double-quoted, with embedded quotes doubled and whitespace preserved. Numbers
are unquoted, and null is an unquoted ``NULL``, so null, the empty string and the string "NULL" stay distinct.
Spark's CSV writer and reader do not support this, so records are formatted and parsed with column expressions.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import NumericType, StructType

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.cumulative import add_exclusive_prefix_sums
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.files import Folder
from ledgermark.sources.lines import read_text, with_positions
from ledgermark.sources.patterns import CELL_PATTERN
from ledgermark.sources.records import undouble_quotes
from ledgermark.sources.store import OutputMetadata, Store

NULL_TEXT = "NULL"

_FILE_KEYS = ["export", "file_name"]

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_COUNTER_BITS = 33

# Spark zero-pads part file numbers to five digits, so more files would not sort in partition order.
_MAX_FILES = 100_000


def format_csv_header(schema: StructType) -> str:
    """Format the schema's column names as a CSV header."""
    return ",".join('"{}"'.format(name.replace('"', '""')) for name in schema.names)


def format_csv_record(schema: StructType) -> Column:
    """Format a row as a CSV record, without a line terminator."""
    quote, cells = lit('"'), []
    for field in schema:
        text = col(field.name).cast("string")
        if not isinstance(field.dataType, NumericType):
            text = concat(quote, replace(text, quote, lit('""')), quote)
        cells.append(coalesce(text, lit(NULL_TEXT)))
    return concat_ws(",", *cells)


def write_csv(rows: DataFrame, path: str, one_header: bool = False) -> None:
    """Write rows to a new folder with one file per partition; sorting the files by name gives the row order.

    Every file starts with the header, unless ``one_header`` limits it to the first file.
    """
    if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES:
        raise ValueError(
            f"CSV files keep their order only with up to {_MAX_FILES} shuffle partitions"
        )
    header = format_csv_header(rows.schema) + "\n"
    row_id = monotonically_increasing_id()
    needs_header = (row_id if one_header else row_id % (1 << _ROW_COUNTER_BITS)) == 0
    records = rows.select(
        concat(when(needs_header, header).otherwise(""), format_csv_record(rows.schema))
    )
    records.write.options(lineSep="\n", maxRecordsPerFile=0, compression="none").text(
        path
    )

    # Spark writes a file for an empty partition only if it is the first; that file still needs a header.
    folder = Folder(rows.sparkSession, path)
    for name, size in folder.file_sizes("part-00000-*").items():
        if not size:
            folder.write_text(name, header)


def export_csv(
    store: Store, name: str, rows: DataFrame, one_header: bool = False
) -> None:
    """Save rows as the store's CSV output ``name``, replacing any previous version."""
    write_csv(
        rows,
        store.new_folder(
            name, OutputMetadata("report" if one_header else "export", rows.schema)
        ),
        one_header,
    )


def read_records(
    spark: SparkSession, export_paths: Mapping[str, str], one_header: bool = False
) -> DataFrame:
    """Read named CSV folders as ``export``, ``row_no`` and ``csv_line``; ``row_no`` is null for headers.

    One scan counts the records per file. Numbering then partitions by file, each of which a single task wrote.
    """
    export_dfs = [
        read_text(spark.read, path).withColumn("export", lit(name))
        for name, path in export_paths.items()
    ]
    lines = with_positions(reduce(DataFrame.unionByName, export_dfs))
    file_stats = checkpoint_and_measure(
        lines.groupBy(*_FILE_KEYS).agg(
            *alias_columns(
                size=count("*"), has_breaks=bool_or(_count_quotes() % 2 == 1)
            )
        )
    )
    multiline_files = file_stats.reshaped(file_stats.rows.filter("has_breaks"))
    if not multiline_files.rows.isEmpty():
        merged_records = _merge_multiline_records(
            lines.join(multiline_files.join_side, _FILE_KEYS, "left_semi")
        )
        lines = lines.join(
            multiline_files.join_side, _FILE_KEYS, "left_anti"
        ).unionByName(merged_records)
        file_stats = checkpoint_and_measure(
            file_stats.rows.filter("NOT has_breaks")
            .drop("has_breaks")
            .union(merged_records.groupBy(*_FILE_KEYS).count())
        )

    file_stats = add_exclusive_prefix_sums(
        file_stats,
        ["export"],
        ["file_name"],
        records_before=col("size"),
        files_before=lit(1),
    )
    row_in_file = col("_place")
    header_count = lit(1) if one_header else col("files_before") + 1
    is_header = (row_in_file == 1) & (col("files_before") < header_count)
    numbered_lines = lines.withColumn("_place", row_number().over(_file_window())).join(
        file_stats.join_side, _FILE_KEYS
    )
    row_no = when(~is_header, col("records_before") + row_in_file - header_count)
    return numbered_lines.select(
        "export", *alias_columns(row_no=row_no, csv_line=col("raw_line"))
    )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the leading fields of each ``csv_line`` and add them as the typed columns of ``schema``."""
    parsed_columns = {}
    for index, field in enumerate(schema):
        cell = regexp_extract(
            "csv_line", rf"\A(?:{CELL_PATTERN},){{{index}}}+({CELL_PATTERN})", 1
        )
        unquoted = undouble_quotes(substring(cell, 2, length(cell) - 2))
        text = when(cell.startswith('"'), unquoted).when(cell != NULL_TEXT, cell)
        parsed_columns[field.name] = text.cast(field.dataType)
    return records.withColumns(parsed_columns)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, one_header: bool = False
) -> DataFrame:
    """Read a CSV folder, preserving the exact values and row order that were written."""
    records = (
        read_records(spark, {"": path}, one_header)
        .filter(col("row_no").isNotNull())
        .orderBy("row_no")
    )
    return parse_records(records.select("csv_line"), schema).select(*schema.names)


def _file_window() -> WindowSpec:
    return Window.partitionBy(*_FILE_KEYS).orderBy("_block_start", "_position")


def _count_quotes() -> Column:
    return octet_length("raw_line") - octet_length(replace("raw_line", lit('"')))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge multiline records. A line is a continuation if an odd number of quotes precede it in the file."""
    starts_record = (
        F.sum(_count_quotes()).over(_file_window()) - _count_quotes()
    ) % 2 == 0
    with_record_ids = lines.withColumn("_starts", starts_record).withColumn(
        "_record", count_if("_starts").over(_file_window())
    )
    sorted_lines = sort_array(
        collect_list(struct("_block_start", "_position", "raw_line"))
    )
    records = with_record_ids.groupBy(*_FILE_KEYS, "_record").agg(
        array_join(sorted_lines["raw_line"], "\n").alias("raw_line")
    )
    return records.withColumnRenamed("_record", "_position").withColumn(
        "_block_start", lit(0)
    )
