"""Read input files as a table of numbered lines.

Spark splits a large file into blocks, and a block's starting line number is unknown at read time. The lines
are therefore staged once with their position in the block, counted per block, and offset by the prefix sum
of those counts. No file has to fit in a single task, and the lines are never sorted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from ledgermark.functions.columns import alias_columns
from ledgermark.operators.cumulative import add_exclusive_prefix_sums
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.schemas import LINE_COLUMNS, LINE_FIELDS, build_schema
from ledgermark.sources.files import Folder
from ledgermark.sources.scratch import staged

_BLOCK_KEYS = ["file_name", "_block_start"]


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read every line under a path, along with its file name and block offset.

    Lines are split on line feeds. Carriage returns are preserved, and a file's byte order mark is dropped.
    """
    text = reader.options(lineSep="\n", recursiveFileLookup=True).text(str(path))
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _block_start",
        "value AS raw_line",
    )


def with_positions(text: DataFrame) -> DataFrame:
    """Add ``_position``, the order in which ``read_text`` read the lines. Stage the result before ``number_lines``."""
    return text.withColumn("_position", monotonically_increasing_id())


def number_lines(positioned_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` within each file and ``line_id`` across files in name order, both 1-based."""
    line_count = col("_lines")
    block_stats = checkpoint_and_measure(
        positioned_lines.groupBy(*_BLOCK_KEYS).agg(
            *alias_columns(_lines=count("*"), _first=F.min("_position"))
        )
    )
    block_stats = add_exclusive_prefix_sums(
        block_stats, ["file_name"], ["_block_start"], _before_in_file=line_count
    )
    block_stats = add_exclusive_prefix_sums(
        block_stats, [], _BLOCK_KEYS, _before=line_count
    )
    line_in_block = col("_position") - col("_first") + 1
    return positioned_lines.join(block_stats.join_side, _BLOCK_KEYS).select(
        (col("_before") + line_in_block).alias("line_id"),
        "file_name",
        (col("_before_in_file") + line_in_block).cast("int").alias("line_no"),
        "raw_line",
    )


@contextmanager
def numbered(text: DataFrame, after_id: int = 0) -> Iterator[DataFrame]:
    """Yield ``read_text`` output as a line table with ids after ``after_id``, valid only inside the ``with`` block."""
    with staged(with_positions(text)) as positioned_lines:
        lines = number_lines(positioned_lines).withColumn(
            "line_id", col("line_id") + after_id
        )
        yield lines.select(*LINE_COLUMNS)


def is_line_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds a Parquet line table rather than CSV files."""
    folder = Folder(spark, path)
    return folder.path.endswith(".parquet") or bool(folder.file_sizes("*.parquet"))


@contextmanager
def delivered_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the line table for a path that holds either CSV files with headers or a Parquet table of their lines.

    CSV files are treated as having arrived in path order.
    """
    if is_line_table(spark, path):
        yield spark.read.schema(build_schema(LINE_FIELDS)).parquet(str(path))
    else:
        with numbered(read_text(spark.read, path)) as lines:
            yield lines


def compute_delivery_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under the path is added, removed or modified. Reads only metadata."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    file_count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count} files, digest {digest}"
