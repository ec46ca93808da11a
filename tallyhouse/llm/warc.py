"""A deterministic, sharded WARC writer and its matching reader.

The same pages produce byte-identical files regardless of input partitioning. Pages are range
partitioned and sorted by URL, with bounds derived from the data, and each task rolls over to a new
file based on compressed size. Each file is written to a hidden temporary path and renamed once
complete. The final name includes the file's checksum, so task retries are idempotent. Renaming the
manifest into place commits the archive, and readers open only the files it lists.

Tasks access the folder through PyArrow, so it can be on HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    sha1,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    WARCINFO,
    Capture,
    CorruptArchiveError,
    Record,
    extract_http_payload,
    build_page_record,
    parse_records,
    build_warcinfo_record,
)
from tallyhouse.sources import files
from tallyhouse.sources.scratch import stage

MANIFEST = "manifest"

_FILES_PER_RANGE = 4
_FEWEST_RANGES, _MOST_RANGES, _SMALLEST_RANGE = 48, 20_000, 1 << 18
_SAMPLES_PER_RANGE = 20
_HEADER_BYTES = 500
_BYTES_PER_BATCH, _ROWS_PER_SLICE = 8 << 20, 256

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": "string",
        "shard": "int32",
        "records": "int64",
        "bytes": "int64",
        "sha256": "string",
        "first_uri": "string",
        "last_uri": "string",
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "target_uri": "string",
        "record_type": "string",
        "record_id": "string",
        "payload": "binary",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "refers_to": "int64",
        "refers_to_record": "string",
        "file": "string",
    }
)


class _GzipMember(NamedTuple):
    shard: int
    page: Capture
    content: bytes


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    file_bytes: int = 1 << 30,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new WARC archive and return its manifest.

    No file exceeds ``file_bytes`` unless a single record does. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a response record and
    the rest get revisit records, with ties broken by URL. All records are stamped with ``date``.
    Raises ``FileExistsError`` if the folder already contains an archive, but a folder left by a
    failed run can be reused.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``. A null id
    is omitted from its record and ranks last in deduplication. Duplicate rows each get a record.
    Other columns are ignored, and empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    if files.exists(spark, files.join(folder, MANIFEST)):
        raise FileExistsError(f"{folder} already holds an archive")
    uri = files.create_folder(spark, folder)

    payload = text_or_empty("html").cast("binary")
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        unhex(sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    ).withColumn("key", _sort_key())
    index = stage(keyed_pages.withColumn("size", length("payload")).drop("payload"))
    bounds = _compute_range_bounds(index, _FILES_PER_RANGE * file_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _iter_gzip_members(_iter_rows(batches), date)
        entries = [
            _write_file(uri, *group, date)
            for group in _group_members_by_file(members, file_bytes, date)
        ]
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)

    # Union the duplicate-payload marker rows and sort them ahead of their pages to avoid a join.
    manifest = (
        keyed_pages.unionByName(
            _find_duplicate_payloads(index, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", _range_index(col("key"), bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", "url", "page_id", "sha1", isnotnull("payload"))
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    temp_path = files.join(folder, f".{MANIFEST}-{uuid.uuid4().hex}")
    manifest.write.parquet(temp_path)
    files.rename(spark, temp_path, files.join(folder, MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive file with its shard, page record count, size, checksum and URI range.

    ``first_uri`` and ``last_uri`` are the minimum and maximum target URIs as written in the records.
    """
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        files.join(folder, MANIFEST)
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page record, with its header values and, for responses, its ``payload``.

    Files are streamed, and the read fails on a digest or record count mismatch.
    """
    manifest = read_manifest(spark, folder)
    uri = files.get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for page in chain.from_iterable(
            _read_file(uri, entry) for entry in _iter_rows(batches)
        ):
            buffer.append(page)
            buffered_bytes += len(page["payload"] or b"") + _HEADER_BYTES
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)

    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(n_shards, "shard").mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _sort_key() -> Column:
    """Build a sort key from the URL, id and digest, so a skewed URL can be split across ranges."""
    return concat_ws(
        " ", "url", lpad(F.hex("page_id"), 16, "0"), F.hex("sha1").substr(1, 8)
    )


def _compute_range_bounds(index: DataFrame, range_bytes: int) -> list[str]:
    """Compute boundary keys that split the pages into ranges of roughly equal byte size.

    Spark's built-in range partitioning samples randomly. To stay deterministic, this samples pages
    by key hash with probability proportional to size, yielding about 20 keys per range.
    """
    weight = col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    min_parallelism = min(_FEWEST_RANGES, total_bytes / _SMALLEST_RANGE)
    n_ranges = min(
        math.ceil(max(total_bytes / range_bytes, min_parallelism)), _MOST_RANGES
    )
    hash_fraction = shiftrightunsigned(xxhash64("key"), 11) / float(2**53)
    sample = index.where(
        hash_fraction * total_bytes < weight * (_SAMPLES_PER_RANGE * n_ranges)
    )
    keys = sorted(sample.select("key").distinct().toArrow()["key"].to_pylist())
    return sorted({keys[i * len(keys) // n_ranges] for i in range(1, n_ranges) if keys})


def _range_index(key: Column, bounds: list[str]) -> Column:
    """Count the bounds less than or equal to ``key`` using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<string>")

    def advance(low: Column, step: Column) -> Column:
        return when(get(bounds_array, low + step - 1) <= key, low + step).otherwise(low)

    steps = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _find_duplicate_payloads(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page whose payload is duplicated, with the ``original`` page for that payload."""
    eligible = index.where(col("size") >= min_bytes).drop("size")
    original = F.min(struct(isnull("page_id").alias("unnumbered"), "page_id", "url"))
    groups = eligible.groupBy("sha1").agg(
        original.alias("original"), count("*").alias("pages")
    )
    # Both sides are staged so that adaptive query execution can handle skew from common payloads.
    return eligible.join(stage(groups.where("pages > 1").drop("pages")), "sha1")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _iter_gzip_members(rows: Iterable[dict], date: str) -> Iterator[_GzipMember]:
    for page_key, group in groupby(
        rows, lambda row: (row["page_id"], row["url"], row["sha1"])
    ):
        page, original = Capture(*page_key), None
        for row in group:
            if row["payload"] is None:
                original = Capture(
                    row["original"]["page_id"], row["original"]["url"], page.sha1
                )
                continue
            refers_to = original if original != page else None
            yield _GzipMember(
                row["shard"],
                page,
                build_page_record(page, row["payload"], refers_to, date),
            )
            page = page._replace(copy=page.copy + 1)


def _group_members_by_file(
    members: Iterable[_GzipMember], file_bytes: int, date: str
) -> Iterator[tuple[int, Iterator[_GzipMember]]]:
    """Group one range's gzip members by file part number, rolling over at ``file_bytes``."""
    part, bytes_left = -1, 0

    def assign_part(member: _GzipMember) -> int:
        nonlocal part, bytes_left
        if len(member.content) > bytes_left:
            part, bytes_left = part + 1, file_bytes - len(
                build_warcinfo_record(member.page.record_id, date)
            )
        bytes_left -= len(member.content)
        return part

    return groupby(members, assign_part)


def _write_file(uri: str, part: int, members: Iterator[_GzipMember], date: str) -> dict:
    file_system, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    first_member, n_records = next(members), 0
    # Track min and max explicitly: escaped or missing URLs are written differently than they sort.
    min_uri = max_uri = first_member.page.target_uri
    warcinfo = build_warcinfo_record(first_member.page.record_id, date)
    checksum = hashlib.sha256(warcinfo)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(warcinfo)
        for member in chain([first_member], members):
            stream.write(member.content)
            checksum.update(member.content)
            target_uri = member.page.target_uri
            min_uri, max_uri = min(min_uri, target_uri), max(max_uri, target_uri)
            n_records += 1
        size = stream.tell()
    file_name = (
        f"pages-{first_member.shard:05d}-{part:05d}-{checksum.hexdigest()[:12]}.warc.gz"
    )
    file_system.move(temp_path, f"{folder}/{file_name}")
    return {
        "file": file_name,
        "shard": first_member.shard,
        "records": n_records,
        "bytes": size,
        "sha256": checksum.hexdigest(),
        "first_uri": min_uri,
        "last_uri": max_uri,
    }


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(uri)
    file_name, n_records = entry["file"], 0
    with file_system.open_input_stream(
        f"{folder}/{file_name}", compression=None
    ) as stream:
        for record in parse_records(gzip.GzipFile(fileobj=stream)):
            if record.headers["WARC-Type"] != WARCINFO:
                n_records += 1
                yield _record_to_page_row(record, file_name)
    if n_records != entry["records"]:
        raise CorruptArchiveError(
            f"{file_name} has {n_records} of its {entry['records']} records"
        )


def _record_to_page_row(record: Record, file_name: str) -> dict:
    headers = record.headers
    size, payload = extract_http_payload(record)
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "target_uri": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": headers["WARC-Payload-Digest"],
        "refers_to": refers_to,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "file": file_name,
    }
