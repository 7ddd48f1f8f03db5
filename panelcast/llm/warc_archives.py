"""Make WARC files seekable by writing one gzip member per record and a sidecar index of their offsets.

Executors stream the files through `pyarrow.fs`, so they must be on a supported filesystem: a shared mount, HDFS, S3
or Google Cloud Storage. A task holds one record in memory at a time, regardless of file size.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.tables import materialise
from panelcast.sources import files

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
_REPORT_SCHEMA = (
    "source string, archive string, n_records long, n_bytes long, error string"
)
_INDEX_SCHEMA = (
    "offset long, length long, record_id string, record_type string, uri string"
)
_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, payload binary"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each gzipped WARC file in `source` into the new directory `target`, and return a per-file report.

    Each file is decompressed once, whether it has one gzip member or many. Record bytes and order are preserved, so
    the output decompresses to the same content. The report has `source`, `archive`, `n_records`, `n_bytes` and `error`.
    For a corrupt file, the complete records before the corruption are kept and `error` describes the failure. A file
    without records produces an empty archive. Files are renamed into place once complete, so retries are idempotent.
    """
    if files.exists(spark, target):
        raise FileExistsError(target)
    target = files.create_folder(spark, target)
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_rewrite_archive(**job, level=level) for job in batch.to_pylist()],
                schema,
            )

    source_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    path = col("_metadata.file_path")
    archive_name = regexp_replace(
        substring_index(path, "/", -1), r"(?<!\.warc)\.gz$", f".gz{ARCHIVE_SUFFIX}"
    )
    jobs = source_files.select(
        path.alias("source"), concat(lit(f"{target}/"), archive_name).alias("archive")
    )
    return materialise(
        jobs.mapInArrow(normalise_partition, _REPORT_SCHEMA), "archive-report"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes: each record's `archive`, `offset`, `length`, `record_id`, `record_type` and `uri`."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(archive_dir, mode="FAILFAST")
    )
    path = col("_metadata.file_path")
    return entries.select(
        left(path, length(path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each index row: `archive`, `offset`, `headers` keyed by lowercase name, and `payload`.

    The payload is the record's content block, without the HTTP header if it is an HTTP message.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _fetch_records(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            records.append(record)
            buffered_bytes += len(record["payload"]) + sum(
                map(len, record["headers"].values())
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return index.select("archive", "offset", "length").mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield each record of a decompressed stream as (fields keyed by lowercase name, raw header, content block).

    Records are delimited only by Content-Length, so a block may contain arbitrary bytes.
    """
    while version := stream.readline(_BUFFER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        lines, fields, name = [version], {}, ""
        while (line := stream.readline(_BUFFER_BYTES)).strip():
            lines.append(line)
            text = line.decode(errors="replace")
            if name and text[0] in " \t":
                fields[name] += f" {text.strip()}"
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = _read_exactly(stream, int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record does not end where its Content-Length says")
        yield fields, b"".join([*lines, line]), block


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly `size` bytes in chunks, so a corrupt length allocates no more than the file contains."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _BUFFER_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends within a record")
        size -= len(chunks[-1])
    return b"".join(chunks)


def _rewrite_archive(
    source: str, archive: str, level: int
) -> dict[str, str | int | None]:
    fs, path = _resolve_uri(source)
    n_records, offset, error = 0, 0, None
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as source_file,
        _atomic_write(archive + INDEX_SUFFIX) as index_file,
        _atomic_write(archive) as archive_file,
    ):
        try:
            for fields, header, block in split_records(
                gzip.GzipFile(fileobj=source_file, mode="rb")
            ):
                member = zlib.compress(header + block + _BLANK_LINE, level, _GZIP_WBITS)
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "uri": fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": archive,
        "n_records": n_records,
        "n_bytes": offset,
        "error": error,
    }


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    for archive, archive_entries in groupby(
        entries, key=lambda entry: entry["archive"]
    ):
        fs, path = _resolve_uri(archive)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                member = zlib.decompress(file.read(entry["length"]), _GZIP_WBITS)
                fields, _, block = next(split_records(io.BytesIO(member)))
                is_http = fields.get("content-type", "").startswith("application/http")
                payload = block.partition(_BLANK_LINE)[2] if is_http else block
                yield {
                    "archive": archive,
                    "offset": entry["offset"],
                    "headers": fields,
                    "payload": payload,
                }


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it into place on success."""
    fs, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(unquote(location), safe='/:@')}"
    )
