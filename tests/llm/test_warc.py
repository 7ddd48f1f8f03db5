"""All pages, records and corrupt files in this module are synthetic test data."""

import gzip
import hashlib
import json
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from panelcast.llm.warc_archives import normalise_archives, read_index, read_records
from panelcast.llm.warc_records import (
    audit_pages,
    build_page_records,
    write_gzip_streams,
)
from panelcast.sources.scratch import small_table
from tests.llm.samples import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"plain",
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n\x00\xff",
    bytes(range(256)) * 9000,
]
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\nNote: folded\r\n\tline\r\n"
    b"content-length: %d\r\n\r\n%b\r\n\r\n" % (i, len(block), block)
    for i, block in enumerate(BLOCKS)
]


def normalise(spark, base_dir, files):
    (base_dir / "in").mkdir()
    for name, content in files.items():
        (base_dir / "in" / name).write_bytes(content)
    return (
        normalise_archives(spark, f"{base_dir}/in", f"{base_dir}/out 100%")
        .sort("source")
        .collect()
    )


def round_trip(spark, base_dir, pages):
    write_gzip_streams(
        build_page_records(pages, datetime(2024, 1, 1, tzinfo=UTC)),
        f"{base_dir}/streams",
        records_per_file=3,
    )
    assert (
        normalise_archives(spark, f"{base_dir}/streams", f"{base_dir}/archives")
        .dropna(subset="error")
        .isEmpty()
    )
    return audit_pages(read_records(read_index(spark, f"{base_dir}/archives")))


def test_each_record_is_a_gzip_member_indexed_by_offset(spark, tmp_path):
    (report,) = normalise(
        spark, tmp_path, {"crawl #1.warc.gz": gzip.compress(b"".join(RECORDS))}
    )
    archive = (tmp_path / "out 100%/crawl #1.warc.gz").read_bytes()
    index = list(
        map(
            json.loads,
            (tmp_path / "out 100%/crawl #1.warc.gz.index.jsonl")
            .read_text()
            .splitlines(),
        )
    )
    assert report[2:] == (len(RECORDS), len(archive), None) and gzip.decompress(
        archive
    ) == b"".join(RECORDS)
    assert [
        zlib.decompress(archive[e["offset"] :][: e["length"]], 31) for e in index
    ] == RECORDS

    filtered_index = read_index(spark, f"{tmp_path}/out 100%").filter(
        "record_id = '<urn:test:2>'"
    )
    (record,) = read_records(filtered_index).collect()
    assert record.payload == BLOCKS[2] and record.headers["note"] == "folded line"
    with pytest.raises(FileExistsError):
        normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out 100%")


def test_reports_corruption_and_preserves_earlier_records(spark, tmp_path):
    files = {
        "a-members.gz": b"".join(map(gzip.compress, RECORDS)),
        "b-empty.gz": gzip.compress(b""),
        "c-cut-short.gz": gzip.compress(b"".join(RECORDS))[:-500],
        "d-wrong-length.gz": gzip.compress(
            RECORDS[1] + RECORDS[0].replace(b"length: 5", b"length: 4")
        ),
        "e-no-gzip.gz": b"just text",
    }
    outcomes = [
        (report.n_records, report.error is None)
        for report in normalise(spark, tmp_path, files)
    ]
    assert outcomes == [(4, True), (0, True), (3, False), (1, False), (0, False)]


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    forged = "\r\n\r\nWARC/1.1\r\n" * 90_000
    pages = [
        (1, "http://example.org/a", large, 5),
        (1, "http://example.org/a", large, 5),
        (-2, "http://example.org/\r\nWARC-Type: forged", large, 5),
        (5, None, large, None),
        (None, "", large, None),
        (6, "http://example.org/ü", small, None),
        (7, "http://example.org/ü", small, None),
        (8, "http://example.org/b", None, None),
        (9, "http://example.org/c", "", None),
        (10, "http://example.org/d", forged, None),
    ]
    pages_df = with_conflicting_columns(
        small_table(spark, [page[:3] for page in pages], PAGES_SCHEMA),
        "digest",
        "record",
        "original",
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in pages
        for payload in [(html or "").encode()]
    ]
    assert Counter(round_trip(spark, tmp_path, pages_df).collect()) == Counter(expected)
    stored = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("archives/*.warc.gz")
    )
    assert stored.count(large.encode()) == 2


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, small_table(spark, [], PAGES_SCHEMA)).isEmpty()
