"""Serialize and parse WARC 1.1 records. Each is a separate gzip member so that it can be read by byte range."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


class Record(NamedTuple):
    """An archived page. A revisit record has no payload, but carries the size and digest of the original one."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(
    record: Record, url: str | None, original_url: str | None, date: str
) -> bytes:
    """Serialize and compress a record. For a revisit, ``original_url`` is the URL of the response it refers to."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _escape_target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    return gzip.compress(
        _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(gzip_member: bytes) -> Record:
    """Decompress and parse a record. Raises ``ValueError`` if the payload does not match its digest."""
    warc_headers, body = _parse_headers(gzip.decompress(gzip_member))
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc_headers["WARC-Type"] == "revisit":
        return Record(
            page_id,
            "revisit",
            refers_to,
            int(http_headers["Content-Length"]),
            digest,
            None,
        )
    if payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return Record(
        page_id, warc_headers["WARC-Type"], None, len(payload), digest, payload
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )
