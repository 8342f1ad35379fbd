"""Read and write indexed WARC web archives.

The writer stores each record's file, offset, length, URL and digest in a Parquet index. Readers filter the index
like any table and fetch only the selected byte ranges, coalescing nearby ranges into one read::

    index = write_archive(pages, folder)
    read_records(index.where("url LIKE '%.org/%'"), folder)

Tasks open the files with ``pyarrow.fs``, so the folder must be a shared mount or a URI that it supports.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermark.llm.texts import text_slices
from ledgermark.llm.warc_records import (
    Record,
    format_record,
    parse_record,
    payload_digest,
)
from ledgermark.operators.joins import join_lookup
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.sources.files import Folder

FILE_BYTES = 256 << 20
# Approximate maximum size of a coalesced read, and the largest gap it may span between two selected records.
READ_BYTES = 4 << 20
GAP_BYTES = 64 << 10
_INDEX_BATCH_ROWS = 4096

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORDS_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and return the index.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at least
    ``revisit_from_bytes`` bytes are deduplicated: the page with the largest ID is written as a response record and
    the others as revisit records. Rows that tie for that ID are all responses, and null IDs sort lowest. A null URL
    is written as ``about:blank`` in the record and stays null in the index. Other columns are ignored, and empty
    input produces an empty index.

    Each task attempt writes its own files, and only files from committed attempts are indexed.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be forged.
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        payloads.where(octet_length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        .where("copies > 1")
        .selectExpr(
            "content",
            "copies",
            "original.page_id AS original_id",
            "original.url AS original_url",
        )
    )
    annotated_pages = join_lookup(
        payloads, checkpoint_and_measure(duplicates), ["content"], "copies", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        nullif("original_id", "page_id").alias("refers_to"),
        "original_url",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        uri=Folder(pages.sparkSession, folder).uri,
        date=date,
        file_bytes=file_bytes,
    )
    annotated_pages.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index: one row per record with its metadata, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows, failing if any record is corrupt.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
    ``payload``, which is null for revisit records. All columns except ``url`` are parsed from the archive files.
    """
    # Index rows are much smaller than their records, so base the partition count on the bytes to fetch.
    selected_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        selected_bytes // (16 * READ_BYTES),
    )
    return (
        index_df.select("file", "offset", "length", "url")
        .repartition(num_partitions, "file", floor(col("offset") / READ_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_read_files, uri=Folder(index_df.sparkSession, folder).uri),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits to their responses."""
    requested_pages = index_df.select(
        "page_id",
        "url",
        struct(
            coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
        ).alias("key"),
    )
    join_key = struct("page_id", "payload_digest")
    responses = (
        read_index(index_df.sparkSession, folder)
        .where("record_type = 'response'")
        .withColumn("key", join_key)
    )
    required_responses = responses.join(
        requested_pages.select("key").distinct(), "key", "left_semi"
    ).dropDuplicates(["key"])
    payloads = read_records(required_responses, folder).select(
        join_key.alias("key"), col("payload").cast("string").alias("html")
    )
    return requested_pages.join(payloads.hint("merge"), "key").drop("key")


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group a file's index entries, which must be sorted by offset, so that each group takes a single read."""
    group, end_offset, group_bytes = [], 0, 0
    for entry in entries:
        if group and (
            entry["offset"] - end_offset > GAP_BYTES
            or max(end_offset - group[0]["offset"], group_bytes) >= READ_BYTES
        ):
            yield group
            group, group_bytes = [], 0
        group.append(entry)
        end_offset = entry["offset"] + entry["length"]
        group_bytes = group_bytes + entry["length"]
    if group:
        yield group


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    pages = (
        page
        for batch in batches
        for row_slice in text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        filesystem.create_dir(root)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        with filesystem.open_output_stream(
            f"{root}/{filename}", compression=None, buffer_size=READ_BYTES
        ) as file:
            for page in chain([first_page], pages):
                record = _page_to_record(page)
                length = file.write(
                    format_record(record, page["url"], page["original_url"], date)
                )
                location = {
                    "url": page["url"],
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                entries.append(record._replace(payload=None)._asdict() | location)
                offset += length
                if offset >= file_bytes:
                    break
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _page_to_record(page: dict) -> Record:
    payload = page["payload"]
    refers_to = page["refers_to"]
    record_type, stored_payload = (
        ("response", payload) if refers_to is None else ("revisit", None)
    )
    return Record(
        page["page_id"],
        record_type,
        refers_to,
        len(payload),
        payload_digest(payload),
        stored_payload,
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with filesystem.open_input_file(f"{root}/{filename}") as file:
            for group in coalesce_ranges(file_entries):
                start = group[0]["offset"]
                data = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                records = [
                    parse_record(
                        data[entry["offset"] - start :][: entry["length"]]
                    )._asdict()
                    | {"url": entry["url"]}
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
