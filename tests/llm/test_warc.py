import gzip
import hashlib
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from uuid import UUID

from gondola.llm.warc_captures import assemble_captures, resolve_revisits
from gondola.llm.warc_files import read_records, write_archives
from gondola.sources.scratch import materialize
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <urn:{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    lines += [
        f"WARC-Concurrent-To: <urn:{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return members


def page_id(capture) -> int | None:
    raw_id = capture and capture.metadata[0].fields.get("page-id")
    return raw_id and int(raw_id)


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    html_with_embedded_warc = (
        "\x00é\r\n\r\n" + record("response", "inner", block=b"x").decode() + "WARC/1."
    )
    rows = [
        (1, "https://example.com/a?b=1#c", "<p>same</p>"),
        (2, "https://example.com/é x\r\nWARC-Type: forged", html_with_embedded_warc),
        *[(3, None, "<p>same</p>")] * 2,
        (None, "", "<p>same</p>"),
        (4, "http://[", None),
        (5, "http://example.com", ""),
        (6, "http://example.com/long", "<p>long</p>" * 500_000),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)),
        str(archive_dir),
        NOON,
        1,
        pages_per_file=2,
    )
    members = [
        member
        for file in archive_dir.glob("*.warc.gz")
        for member in split_gzip_members(file.read_bytes())
    ]
    assert len(members) == 3 * len(rows)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    captures = resolve_revisits(
        materialize(
            assemble_captures(materialize(read_records(spark, str(archive_dir))))
        )
    ).collect()
    actual = []
    for capture in captures:
        payload = (capture.original or capture).response.payload
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.headers["warc-payload-digest"] == f"sha1:{digest}"
        assert (
            capture.response.http_status,
            capture.response.date.astimezone(UTC),
        ) == (200, NOON)
        assert capture.request.target_uri == capture.response.target_uri
        record_ids = {
            UUID(warc_record.record_id.strip("<>"))
            for warc_record in (capture.request, capture.response, *capture.metadata)
        }
        assert [record_id.version for record_id in record_ids] == [8, 8, 8]
        actual.append(
            (
                page_id(capture),
                payload.decode(),
                capture.response.record_type,
                page_id(capture.original),
            )
        )
    expected_by_id = {
        row_id: ("revisit", 3) if row_id in (1, None) else ("response", None)
        for row_id, *_ in rows
    }
    assert sort_rows(actual) == sort_rows(
        (row_id, html or "", *expected_by_id[row_id]) for row_id, _, html in rows
    )
    revisit_capture = next(capture for capture in captures if page_id(capture) == 1)
    assert (revisit_capture.request.http_line, revisit_capture.request.fields) == (
        "GET /a?b=1 HTTP/1.1",
        {"host": "example.com"},
    )
    assert revisit_capture.response.payload == b""


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    archives = {
        "a": [
            record("warcinfo", "info"),
            record("request", "q1"),
            record("metadata", "m2", "q2"),
        ],
        "b": [
            record("response", "r1", "q1", "m1b"),
            record("response", "r2"),
            record("request", "orphan", "gone"),
        ],
        "c": [
            record("metadata", "m1b"),
            *[record("metadata", "m1a", "r1", "q1")] * 2,
            record("request", "q2", "r2"),
        ],
        "d": [record("resource", "r3")],
    }
    for name, records in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    captures = assemble_captures(materialize(read_records(spark, str(tmp_path))))
    assert collect_sorted(
        captures, "response.record_id", "request.record_id", "metadata.record_id"
    ) == [
        ("<urn:r1>", "<urn:q1>", ["<urn:m1a>", "<urn:m1b>"]),
        ("<urn:r2>", "<urn:q2>", ["<urn:m2>"]),
        ("<urn:r3>", None, []),
    ]


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    # Deliberately corrupted: leading junk, a Content-Length that is too small, and a truncated final record.
    valid_record = record("resource", "whole", block=b"12345")
    corrupt_data = (
        b"junk"
        + valid_record.replace(b"Length: 5", b"Length: 2")
        + valid_record
        + valid_record[:-7]
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(corrupt_data))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(valid_record))
    assert collect_sorted(
        read_records(spark, str(tmp_path)), "record_type", "payload"
    ) == [
        *[("damaged", b"12"), ("damaged", b"12345\r\n\r\n"), ("damaged", b"junk")],
        *[("resource", b"12345")] * 2,
    ]
