"""Serialize and parse WARC records (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

# The prefix of every WARC 1.0 and 1.1 record.
RECORD_START = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_HTTP_STATUS_LINE = re.compile(r"HTTP/\S+ (\d{3})\b", re.ASCII)


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields one per line, skipping None values and replacing embedded line breaks with spaces."""
    lines = (
        " ".join(f"{name}: {value}".splitlines())
        for name, value in fields.items()
        if value is not None
    )
    return "".join(line + "\r\n" for line in lines).encode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_bytes = format_fields({**headers, "Content-Length": len(block)})
    return b"".join([RECORD_START, b"1\r\n", header_bytes, b"\r\n", block, _BLANK_LINE])


def _parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    text = lines.decode(errors="replace")
    for line in (
        _HEADER_CONTINUATION.sub(" ", text) if "\n " in text or "\n\t" in text else text
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    record = {
        "record_type": headers.get("warc-type"),
        "headers": headers,
        "payload": block,
    }
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        header_bytes, *body = _HTTP_HEAD_END.split(block, maxsplit=1)
        start_line, _, header_lines = header_bytes.partition(b"\n")
        http_line = start_line.decode(errors="replace").strip()
        status = _HTTP_STATUS_LINE.match(http_line)
        record.update(
            http_line=http_line,
            http_status=status and int(status[1]),
            fields=_parse_fields(header_lines),
        )
        record["payload"] = b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        record["fields"] = _parse_fields(block)
    return record


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from the chunks of a single file split on ``RECORD_START``.

    ``Content-Length`` determines where a record ends, so a payload may contain nested records. Malformed
    chunks and records that do not match their declared length are yielded with the type ``damaged``.
    """
    chunks = iter(chunks)
    for chunk in filter(None, chunks):
        header_bytes, _, body = chunk.partition(_BLANK_LINE)
        headers = _parse_fields(header_bytes)
        if (
            not re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
            or "warc-type" not in headers
        ):
            yield {"record_type": "damaged", "payload": chunk}
            continue
        content_length = int(headers["content-length"])
        body_chunks = [body]
        bytes_read = len(body)
        while (
            bytes_read < content_length
            and (next_chunk := next(chunks, None)) is not None
        ):
            body_chunks.append(next_chunk)
            bytes_read += len(RECORD_START) + len(next_chunk)
        body = RECORD_START.join(body_chunks)
        if bytes_read < content_length or body[content_length:].strip(b"\r\n"):
            yield {"record_type": "damaged", "headers": headers, "payload": body}
        else:
            yield _parse_record(headers, body[:content_length])
