"""Write pages to compressed WARC files and read WARC files into a DataFrame of records.

Both use Spark's built-in text source, so they work on any file system Spark supports, and task
retries leave no partial or duplicate files.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gondola.llm.columns import quoted_col
from gondola.llm.warc_records import (
    RECORD_START,
    format_fields,
    format_record,
    parse_records,
)
from gondola.operators.joins import join_lookup
from gondola.sources import files
from gondola.sources.scratch import materialize, scratch_scope

# The metadata record field that stores the page id.
PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS = re.compile(
    r"(?:[^:/?#]+://(?:[^/?#]*@)?(?P<host>[^/?#]*))?/?(?P<path>[^#]*)"
)
_BATCH_BYTES = 4 * 1024 * 1024
_SERIALIZE_BATCH_SIZE = 256
# The two free bits of the UUID variant digit distinguish the records within a capture.
_ROLE_DIGITS = {"request": "8", "response": "9", "metadata": "a"}
_TEXT_MAP = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "headers": _TEXT_MAP,
        "http_line": pa.string(),
        "http_status": pa.int32(),
        "fields": _TEXT_MAP,
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32. Each group of ten hex digits maps to eight characters."""
    groups = (
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*groups), string.digits + letters[:22], letters + "234567"
    )


def _record_id(digest: str, role: str) -> str:
    """Build a version 8 UUID from a capture's hex digest and the record's role."""
    variant = _ROLE_DIGITS[role]
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-8{digest[12:15]}-{variant}{digest[15:18]}-{digest[18:30]}>"


def _build_capture_records(page: dict, date: str) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for a page."""
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    url_parts = _URL_PARTS.match(url)
    response_id = _record_id(page["capture"], "response")

    def build_record(role: str, headers: dict[str, object], block: bytes) -> bytes:
        common_headers = {
            "WARC-Record-ID": _record_id(page["capture"], role),
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return format_record({"WARC-Type": role, **common_headers, **headers}, block)

    headers = {
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    response = b"HTTP/1.1 200 OK\r\n" + format_fields(http_fields) + b"\r\n"
    if page["original"]:
        refers_to = _record_id(page["original"], "response")
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        }
    else:
        response += page["payload"]
    request = (
        f"GET /{url_parts['path']} HTTP/1.1\r\n".encode()
        + format_fields({"Host": url_parts["host"]})
        + b"\r\n"
    )
    metadata = format_fields({PAGE_ID_FIELD: page["id"]})
    concurrent_to = {"WARC-Concurrent-To": response_id}
    return [
        build_record(
            "request",
            {**concurrent_to, "Content-Type": "application/http; msgtype=request"},
            request,
        ),
        build_record("response", headers, response),
        build_record(
            "metadata",
            {**concurrent_to, "Content-Type": "application/warc-fields"},
            metadata,
        ),
    ]


def _gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record with a window sized to fit. Initializing a full window costs more than compressing a short record."""
    window_bits = min(max(len(record).bit_length() + 1, 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level, wbits=16 + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def _compress_records(records: list[bytes], level: int) -> bytes:
    """Compress each record as a gzip member, omitting the final byte, which the text writer's line separator restores.

    It is the most significant byte of the last member's uncompressed size, so it is 0 for a small metadata record.
    """
    return b"".join(_gzip_member(record, level) for record in records)[:-1]


def _serialize(
    date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SERIALIZE_BATCH_SIZE):
            pages = batch.slice(start, _SERIALIZE_BATCH_SIZE).to_pylist()
            yield pa.record_batch(
                {
                    "bytes": [
                        _compress_records(_build_capture_records(page, date), level)
                        for page in pages
                    ]
                }
            )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 20_000,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a request, a response and a metadata record per row to ``*.warc.gz`` files in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is
    written as a response, and the rest as revisits that reference it and store no payload.

    The payload is the UTF-8 encoded HTML, of any length, or empty if null. A null URL is written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. A null id is omitted
    from the metadata and sorts lowest. Rows that tie for the largest id are all written as responses.
    Record ids are derived from the row and capture time, so duplicate rows produce duplicate records.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(quoted_col(html_column).cast("binary"), F.lit(b""))
    captures = pages.select(
        quoted_col(id_column),
        F.make_valid_utf8(quoted_col(url_column)),
        payload,
        payload_digest(payload),
    )
    captures = captures.toDF("id", "url", "payload", "digest")
    captures = captures.withColumn(
        "capture",
        F.md5(F.concat(F.lit(date), F.to_json(F.struct("id", "url", "digest")))),
    )

    last_capture = F.max(F.struct("id", "capture")).alias("last")
    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(last_capture, F.count("*").alias("n"))
    )
    original = F.when(~F.col("id").eqNullSafe(F.col("last.id")), F.col("last.capture"))
    with scratch_scope(spark):
        duplicates = materialize(duplicates.where(F.col("n") > 1))
        with_original = join_lookup(captures, duplicates, "digest", "left").select(
            *captures.columns, original.alias("original")
        )
        serialized = with_original.mapInArrow(
            partial(_serialize, date, compression_level), "bytes binary"
        )
        writer = serialized.select(F.col("bytes").cast("string")).write.option(
            "maxRecordsPerFile", pages_per_file
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    for path in files.list_data_files(spark, [output_dir]):
        files.rename(spark, path, path.removesuffix(".txt") + ".warc.gz")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _SERIALIZE_BATCH_SIZE):
            columns = batch.slice(start, _SERIALIZE_BATCH_SIZE).columns
            yield from zip(
                *(column.to_numpy(zero_copy_only=False) for column in columns)
            )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for file, rows in groupby(_rows(batches), itemgetter(0)):
        for record in parse_records(map(itemgetter(1), rows)):
            records.append({"file": file, **record})
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``paths`` as one row per record. Each file is streamed through a single task.

    Each row has ``file``, ``record_type``, ``record_id``, ``target_uri``, ``date``, ``concurrent_to``,
    ``refers_to`` and a map of all WARC ``headers``. HTTP messages are split into ``http_line``,
    ``http_status``, ``fields`` and the raw ``payload``. Metadata is also parsed into ``fields``. Keys
    in both maps are lowercase. Malformed or truncated records have the type ``damaged``.
    """
    chunks = spark.read.text(paths, lineSep=RECORD_START.decode())
    chunks = chunks.select("_metadata.file_path", F.col("value").cast("binary"))
    headers = F.col("headers")
    concurrent_ids = F.regexp_extract_all(
        F.coalesce(headers["warc-concurrent-to"], F.lit("")), F.lit("<[^>]*>"), 0
    )
    return chunks.mapInArrow(_parse, from_arrow_schema(_RECORD_SCHEMA)).withColumns(
        {
            "record_id": headers["warc-record-id"],
            "target_uri": F.btrim(headers["warc-target-uri"], F.lit("<>")),
            "date": F.try_to_timestamp(headers["warc-date"]),
            "concurrent_to": concurrent_ids,
            "refers_to": headers["warc-refers-to"],
        }
    )
