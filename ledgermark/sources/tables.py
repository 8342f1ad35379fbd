"""Read tables with their declared schemas. Each is stored as ``NAME.parquet``, either a file or a directory."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermark.schemas import TABLE_SCHEMAS
from ledgermark.sources.files import Folder

# Input bytes per core in each micro-batch. Limits the shuffle size while a stream processes a backlog.
BATCH_BYTES_PER_CORE = 512 << 20


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def create_views(spark: SparkSession, data_dir: str) -> None:
    """Register each known table in ``data_dir`` as a temporary view of the same name."""
    existing_files = Folder(spark, data_dir).file_sizes("*.parquet")
    for table_name in TABLE_SCHEMAS:
        if f"{table_name}.parquet" in existing_files:
            read_table(spark, data_dir, table_name).createOrReplaceTempView(table_name)


def get_batch_limit_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    """Return the file source option that limits micro-batch size: by file count if given, otherwise by bytes."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    # Spark streams only from directories and globs, so use a glob to also support single-file tables.
    path_glob = re.sub(r"[^/]+$", r"{\g<0>}", get_table_path(data_dir, table_name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        **get_batch_limit_options(spark, files_per_batch)
    )
    return reader.parquet(path_glob)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients, without using Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
