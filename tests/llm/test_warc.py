"""Tests for writing WARC archives and reading them back through the index."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from ledgermark.llm import warc
from ledgermark.llm.warc_records import Record, format_record, parse_record
from ledgermark.sources.tables import create_local_df
from tests.llm.corpus import to_multiset, generate_prose

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL and a payload that attempt WARC header injection.
PAGES = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<p>{generate_prose(page_id % 15, 80)}</p>",
        )
        for page_id in range(40)
    ),
    (50, None, None),
    (51, "", ""),
    (
        52,
        "https://example.org/é x\r\nWARC-Type: metadata",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (53, "https://example.org/long", generate_prose("long", 300_000)),
    *[(54, "https://example.org/twice", "twice")] * 2,
    (None, "https://example.org/stray", "twice"),
    (None, "https://example.org/alone", "alone"),
]


def expected_records(revisit_from_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in PAGES
                if (other_html or "") == (html or "") and other_id
            ),
            default=None,
        )
        refers_to = (
            canonical_id
            if len(payload) >= revisit_from_bytes and canonical_id != page_id
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "revisit" if refers_to else "response"
        ), refers_to


def summarize_records(index_df, archive_dir):
    records_df = warc.read_records(index_df, archive_dir)
    return to_multiset(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


@pytest.fixture(scope="module")
def pages(spark):
    return (
        create_local_df(spark, PAGES, SCHEMA)
        .withColumns({"payload": lit(1), "content": lit(2)})
        .coalesce(2)
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    return warc.write_archive(pages, str(archive_dir), file_bytes=4000), archive_dir


def test_records_round_trip(archive):
    index_df, archive_dir = archive

    assert summarize_records(index_df, str(archive_dir)) == Counter(expected_records(0))


def test_payloads_below_revisit_threshold_are_not_deduplicated(
    pages, tmp_path, nothing_is_small
):
    archive_dir = f"file:{tmp_path}/an archive"

    assert summarize_records(
        warc.write_archive(pages, archive_dir, revisit_from_bytes=6), archive_dir
    ) == Counter(expected_records(6))


def test_read_pages_resolves_revisits_when_responses_are_filtered_out(archive):
    index_df, archive_dir = archive
    expected = [
        (page_id, url, html or "")
        for page_id, url, html in PAGES
        if page_id is None or not 10 <= page_id < 50
    ]

    pages = warc.read_pages(
        index_df.filter("page_id IS NULL OR page_id NOT BETWEEN 10 AND 49"),
        str(archive_dir),
    )

    assert to_multiset(pages, "page_id", "url", "html") == Counter(expected)


def test_index_covers_files_with_contiguous_valid_records(archive):
    index_df, archive_dir = archive
    end_offsets = Counter()
    for entry in index_df.orderBy("offset").collect():
        assert entry.offset == end_offsets[entry.file]
        end_offsets[entry.file] += entry.length
        record = gzip.decompress(
            (archive_dir / entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: re")
            and header.count(b"\r\nWARC-Type") == 1
        )
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(
            b"\r\n"
        ) and block.endswith(b"\r\n\r\n")

    assert len(end_offsets) > 2 and end_offsets == {
        file.name: file.stat().st_size for file in archive_dir.glob("*.warc.gz")
    }


def test_index_excludes_files_from_failed_task_attempts(pages, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    index_df = warc.write_archive(
        pages.mapInArrow(fail_first_attempt, pages.schema), str(tmp_path)
    )

    assert summarize_records(index_df, str(tmp_path)) == Counter(expected_records(0))


def test_coalesces_only_nearby_byte_ranges():
    offsets = [0, 100, 5000, 5100 + warc.GAP_BYTES + 1]
    groups = warc.coalesce_ranges(
        {"offset": offset, "length": 100} for offset in offsets
    )

    assert [len(group) for group in groups] == [3, 1]


def test_rejects_payload_digest_mismatch():
    # The digest is deliberately incorrect.
    gzip_member = format_record(
        Record(1, "response", None, 4, "A" * 32, b"page"),
        None,
        None,
        "2024-01-01T00:00:00Z",
    )

    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip_member)


def test_empty_input(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")

    assert not summarize_records(
        warc.write_archive(create_local_df(spark, [], SCHEMA), archive_dir), archive_dir
    )
