"""Test that WARC archives round-trip, are byte-for-byte reproducible and commit atomically.

All pages are synthetic, and archive corruption is simulated.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException, PythonException

from tallyhouse.llm import queries
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.sources import files
from tallyhouse.sources.literals import create_literal_df
from tests.compare import assert_same_rows, run_sql
from tests.faults import Crash
from tests.llm.corpus import collect_by_id, add_conflicting_columns, read_sample_rows
from tests.shop import collect_records, values


def create_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_sample_pages_round_trip_with_matching_digests(spark, tables):
    expected = []
    for page in read_sample_rows(tables("sf0.01"), "pages"):
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, "response", None))
    actual_df = queries.warc_round_trip(spark, tables("sf0.01"))
    assert sorted(values(actual_df)) == sorted(expected)
    assert_same_rows(actual_df, run_sql(queries.ARCHIVED_PAGES_SQL, tables("sf0.01")))


def test_edge_case_pages_round_trip_and_duplicate_payloads_refer_to_lowest_id(
    spread, tmp_path
):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = "x" * 9_000_000
    rows = [
        (None, "a", warc_like_html),
        (-7, "z\r\nEvil: 1 ü", warc_like_html),
        (1, None, None),
        (2, "", ""),
    ]
    rows += [
        (3, "a", warc_like_html),
        *[(4, "twice", "same")] * 2,
        (5, "long", large_html),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_warc(add_conflicting_columns(create_pages_df(spread, rows)), archive_dir)
    records = collect_records(
        read_warc(spread, archive_dir).orderBy("page_id", "record_type")
    )
    payload_size = len(warc_like_html.encode())
    assert [
        (r["page_id"], r["payload"], r["payload_bytes"], r["refers_to"])
        for r in records
    ] == [
        (None, None, payload_size, -7),
        (-7, warc_like_html.encode(), payload_size, None),
        (1, b"", 0, None),
        (2, None, 0, 1),
        (3, None, payload_size, -7),
        (4, b"same", 4, None),
        (4, None, 4, 4),
        (5, large_html.encode(), len(large_html), None),
    ]
    assert [r["target_uri"] for r in records[1:3]] == [
        "z%0D%0AEvil:%201%20%C3%BC",
        "urn:page:1",
    ]
    assert len({r["record_id"] for r in records}) == len(rows)
    response_ids = {
        r["page_id"]: r["record_id"] for r in records if r["record_type"] == "response"
    }
    assert all(
        r["refers_to_record"] == response_ids.get(r["refers_to"]) for r in records
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
    write_warc(create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3)
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert values(revisits_df, "page_id", "refers_to") == [(4, 3)]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, spread, tmp_path
):
    rng = random.Random(0)
    payloads = [rng.choice(("copy", rng.randbytes(900).hex())) for _ in range(600)]
    rows = [
        (n, "hot" if n % 3 else f"p/{rng.random()}", html)
        for n, html in enumerate(payloads)
    ]
    baseline_dir = tmp_path / "one"
    repartitioned_dir = tmp_path / "other"
    manifest = collect_by_id(
        write_warc(create_pages_df(spark, rows), str(baseline_dir), file_bytes=20_000),
        "file",
    )
    write_warc(
        create_pages_df(spread, rows[::-1]).repartition(7),
        str(repartitioned_dir),
        file_bytes=20_000,
    )
    warc_files = read_warc_files(baseline_dir)
    assert (
        warc_files == read_warc_files(repartitioned_dir)
        and warc_files.keys() == manifest.keys()
    )

    uri_headers = []
    for name, content in warc_files.items():
        assert len(content) == manifest[name]["bytes"] <= 20_000
        assert hashlib.sha256(content).hexdigest() == manifest[name]["sha256"]
        lines = gzip.decompress(content).split(b"\r\n")
        assert lines[:2] == [b"WARC/1.1", b"WARC-Type: warcinfo"]
        uri_headers += [line for line in lines if line.startswith(b"WARC-Target-URI")]
    assert len(uri_headers) == 600 and uri_headers == sorted(uri_headers)
    hot_shards = {
        entry["shard"] for entry in manifest.values() if entry["first_uri"] == "hot"
    }
    assert 4 < len(hot_shards) < len(warc_files) / 2


def test_uris_with_long_common_prefix_are_fully_sorted(spark, tmp_path):
    rows = [(n, f"{'p/' * 500}{99 - n}", str(n)) for n in range(60)]
    write_warc(create_pages_df(spark, rows), str(tmp_path), file_bytes=3000)
    lines = (
        gzip.decompress(b"".join(read_warc_files(tmp_path).values()))
        .decode()
        .splitlines()
    )
    uris = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
    assert uris == sorted(url for _, url, _ in rows)


def test_manifest_uri_range_covers_escaped_and_fallback_uris(spark, tmp_path):
    rows = [(1, None, "one"), (2, "a", "two"), (3, "ü", "three")]
    manifest_df = write_warc(create_pages_df(spark, rows), str(tmp_path))
    assert values(manifest_df, "first_uri", "last_uri") == [("%C3%BC", "urn:page:1")]


def test_archive_is_visible_only_after_manifest_commit(spark, tmp_path):
    archive_dir = str(tmp_path)
    with mock.patch.object(files, "rename", side_effect=Crash), pytest.raises(Crash):
        write_warc(create_pages_df(spark, [(1, "a", "first try")]), archive_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_warc(spark, archive_dir)
    write_warc(create_pages_df(spark, [(1, "a", "second try")]), archive_dir)
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, [(1, "a", "third try")]), archive_dir)
    assert values(read_warc(spark, archive_dir), "payload") == [(b"second try",)]


def test_reading_corrupted_archive_raises(spark, tmp_path):
    write_warc(create_pages_df(spark, [(1, "a", "sound")]), str(tmp_path))
    ((name, content),) = read_warc_files(tmp_path).items()
    altered_content = gzip.compress(
        gzip.decompress(content).replace(b"sound", b"wrong")
    )
    for corrupted_content, expected_error in (
        (altered_content, "altered"),
        (b"", "0 of its 1 records"),
    ):
        (tmp_path / name).write_bytes(corrupted_content)
        with pytest.raises(PythonException, match=expected_error):
            read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
