"""Parse and serialize WARC 1.1 records (ISO 28500), their segments, and the HTTP messages they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)


class CorruptRecordError(ValueError):
    """Raised when a record cannot be read. The message is an error code identifying the problem."""


class Record(NamedTuple):
    """A WARC record's header fields and content block. Parsed records have lowercase field names."""

    fields: dict[str, str]
    block: bytes

    def serialised(self) -> bytes:
        """Serialize the record, excluding the two CRLFs that terminate it in an archive."""
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in self.fields.items()
            if value is not None
        )
        return (
            f"WARC/1.1\r\n{header}Content-Length: {len(self.block)}\r\n\r\n".encode()
            + self.block
        )


def record_id(*key_parts: object) -> str:
    """Derive a deterministic id from ``key_parts``, so that a retried task writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_record(record: Record, segment_bytes: int) -> Iterator[Record]:
    """Split a record into a first segment and continuations, or yield it unchanged if it fits in one segment."""
    fields, block = record
    if len(block) <= segment_bytes:
        yield record
        return
    yield Record({**fields, "WARC-Segment-Number": "1"}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": str(segment_number),
            "WARC-Segment-Total-Length": (
                str(len(block)) if start + segment_bytes >= len(block) else None
            ),
        }
        yield Record(continuation_fields, block[start : start + segment_bytes])


def join_segments(segments: Iterable[Record]) -> bytes:
    """Reassemble a record's block from its segments, in any order. Duplicate segments are ignored."""
    blocks, total_lengths = {}, set()
    for fields, block in segments:
        if (
            blocks.setdefault(_parse_int_field(fields, "warc-segment-number"), block)
            != block
        ):
            raise CorruptRecordError("conflicting_segments")
        if "warc-segment-total-length" in fields:
            total_lengths.add(_parse_int_field(fields, "warc-segment-total-length"))
    if not total_lengths or sorted(blocks) != list(range(1, len(blocks) + 1)):
        raise CorruptRecordError("missing_segment")
    if total_lengths != {sum(map(len, blocks.values()))}:
        raise CorruptRecordError("wrong_total_length")
    return b"".join(block for _, block in sorted(blocks.items()))


def read_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raises ``CorruptRecordError`` at the first unreadable one."""
    stream = io.BytesIO(archive)
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 18)
        if archive.startswith(b"\x1f\x8b")
        else stream
    )
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptRecordError("bad_header")
            fields = _read_fields(stream)
            yield Record(
                fields, _read_block(stream, _parse_int_field(fields, "content-length"))
            )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("truncated") from error


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, dechunked if needed. Chunk extensions and trailers are ignored."""
    headers, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise CorruptRecordError("bad_http")
    if not _CHUNKED.search(headers):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        offset = end + 2
    raise CorruptRecordError("bad_chunking")


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    for line in stream:
        text = line.decode("utf-8", "replace")
        if text in ("\r\n", "\n"):
            return fields
        if text[0] in " \t" and fields:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    raise CorruptRecordError("truncated")


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in bounded chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 1 << 24)))
        if not chunks[-1]:
            raise CorruptRecordError("truncated")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_int_field(fields: dict[str, str], name: str) -> int:
    if not re.fullmatch("[0-9]{1,18}", fields.get(name, "")):
        raise CorruptRecordError("bad_header")
    return int(fields[name])
