"""Serialisation and parsing of individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"

# Extension headers that preserve the IDs from the pages table in an archive.
PAGE_ID = "WARC-Source-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive fails length, digest or manifest validation."""


class Capture(NamedTuple):
    """The unique key of a page record. ``copy`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    sha1: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id} {self.url!a} {self.sha1.hex()} {self.copy}")

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded to prevent header injection, or a URN if the URL is missing."""
        return (
            quote(self.url, string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )


class Record(NamedTuple):
    """A parsed WARC record."""

    headers: dict[str, str]
    block: bytes


def build_warcinfo_record(label: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": WARCINFO,
        "WARC-Record-ID": _record_id(f"{label} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a compressed response record, or a headers-only revisit if ``original`` is given."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        PAGE_ID: page.page_id,
        "WARC-Payload-Digest": _format_digest(page.sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"%s%d%s" % (_HTTP_HEAD, len(payload), _BLANK_LINE)
    if not original:
        return _compress_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original.page_id,
    }
    return _compress_record(headers | revisit_headers, http_headers)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, verifying each block digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise CorruptArchiveError(
                f"{headers['WARC-Record-ID']} is cut off or altered"
            )
        yield Record(headers, block)


def extract_http_payload(record: Record) -> tuple[int, bytes | None]:
    """Return the full payload length and the digest-verified payload (``None`` for a revisit)."""
    http_headers, _, payload = record.block.partition(_BLANK_LINE)
    if record.headers["WARC-Type"] == REVISIT:
        return int(http_headers.removeprefix(_HTTP_HEAD)), None
    if compute_digest(payload) != record.headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"the payload of {record.headers['WARC-Record-ID']} is altered"
        )
    return len(payload), payload


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as one gzip member, with no gzip timestamp so output is deterministic."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS)
