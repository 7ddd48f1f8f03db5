"""Serialise web pages as WARC 1.1 records, deduplicating payloads with revisit records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    substring_index,
    when,
)

from panelcast.llm.tables import materialise
from panelcast.operators.joins import broadcast_if_small, aggregate_for_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_PREFIX = "urn:page:"
_CRLF = "\r\n"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one WARC `record`, without its trailing blank lines, per row of integer `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages sharing a payload of at least
    `min_revisit_bytes`, the one with the largest id is a response and the others are revisits that refer to it. All
    other rows, including those with a null id, are responses. Duplicate rows produce duplicate records. A missing URL
    is written as `about:blank`, and whitespace or control characters in a URL as `%20`.
    """
    payload = coalesce("html", lit(""))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    large_pages = pages.filter(octet_length("payload") >= min_revisit_bytes)
    digests = materialise(
        large_pages.select("page_id", "digest").distinct(), "payload-digests"
    )
    originals = aggregate_for_join(
        digests, "digest", F.max("page_id").alias("original"), count("*").alias("n")
    )
    revisits = digests.join(originals.filter(col("n") > 1), "digest").filter(
        col("page_id") < col("original")
    )
    revisits = broadcast_if_small(materialise(revisits.drop("n"), "revisits"))

    is_revisit = col("original").isNotNull()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("payload"),
    }
    block = concat(
        _format_header("HTTP/1.1 200 OK", http_headers),
        when(is_revisit, "").otherwise(col("payload")),
    )
    url = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id("page_id"),
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _format_record_id("original")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length("block"),
    }
    blocks = pages.join(revisits, ["page_id", "digest"], "left").withColumn(
        "block", block
    )
    return blocks.select(
        concat(_format_header("WARC/1.1", warc_headers), "block").alias("record")
    )


def write_gzip_streams(
    records: DataFrame, output_dir: str, records_per_file: int = 50_000
) -> None:
    """Write the records to a new directory with Spark's text writer, which produces one gzip stream per file.

    These files can only be read sequentially; `warc_archives.normalise_archives` makes them seekable.
    """
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.select("record").write.options(**options).text(
        output_dir, compression="gzip", lineSep=2 * _CRLF
    )


def audit_pages(records: DataFrame) -> DataFrame:
    """Report `page_id`, `record_type` and `refers_to` for `build_page_records` output read back from an archive.

    `payload_bytes` and `payload_digest` are computed from the stored payload. For a revisit they come from the
    referenced response, and are null if that response is missing.
    """
    headers = col("headers")
    record_stats = records.select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias("stated"),
    )
    record_stats = materialise(record_stats, "measured-records")
    responses = record_stats.filter(col("record_type") == "response")
    payloads = responses.select(
        col("page_id").alias("refers_to"), "stated", "payload_bytes", "payload_digest"
    )
    revisits = record_stats.filter(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = revisits.join(
        materialise(payloads.distinct(), "payloads"), ["refers_to", "stated"], "left"
    )
    return responses.unionByName(resolved_revisits).drop("stated")


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _format_record_id(id_column: str) -> Column:
    return format_string(f"<{_ID_PREFIX}%s>", id_column)


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, f"<{_ID_PREFIX}(.*)>", 1).try_cast("long")
