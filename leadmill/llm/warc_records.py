"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

Record = tuple[dict[str, str], bytes]

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_END_OF_RECORD = re.compile(rb"\r?\n\r?\n|[\r\n]*(?:WARC/\d|\Z)")
_LOOK_AHEAD_BYTES = 16
_BLOCK_LENGTH = re.compile("[0-9]{1,20}")
# Mandatory fields that appear exactly once per record.
_NON_REPEATABLE_FIELDS = frozenset(
    {"warc-record-id", "content-length", "warc-date", "warc-type"}
)
_MAX_HEADER_BYTES = 16 << 20
# Larger values do not fit in a Spark row.
_MAX_BLOCK_BYTES = (1 << 31) - 1
_END_OF_HEADER = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


class _LookaheadBuffer:
    """Buffers a byte stream until it is consumed, so a malformed record does not discard the records after it."""

    def __init__(self, pieces: Iterator[bytes]):
        self.data, self._pieces = bytearray(), pieces

    def has(self, size: int) -> bool:
        while len(self.data) < size and (piece := next(self._pieces, None)) is not None:
            self.data += piece
        return len(self.data) >= size

    def _head(self) -> bytes | None:
        while not (terminator := _END_OF_HEADER.search(self.data)):
            if len(self.data) > _MAX_HEADER_BYTES or not self.has(len(self.data) + 1):
                return None
        return bytes(self.data[: terminator.end()])

    def skip_to_version_line(self) -> bool:
        """Skip to the next version line and return whether the skipped bytes were all whitespace."""
        is_blank, has_more = True, True
        while not (version_match := _VERSION_LINE.search(self.data)) and has_more:
            is_blank = is_blank and not self.data[:-_LOOK_AHEAD_BYTES].strip()
            del self.data[:-_LOOK_AHEAD_BYTES]
            has_more = self.has(len(self.data) + 1)
        start = version_match.start() if version_match else len(self.data)
        is_blank = is_blank and not self.data[:start].strip()
        del self.data[:start]
        return is_blank

    def take_record(self) -> Record | None:
        """Consume the record at this version line. If its header or length is invalid, skip one byte and return None."""
        header = self._head()
        fields = _parse_header_fields(header) if header else {}
        if (
            _BLOCK_LENGTH.fullmatch(length := fields.get("content-length", ""))
            and int(length) <= _MAX_BLOCK_BYTES
        ):
            end = len(header) + int(length)
            self.has(end + _LOOK_AHEAD_BYTES)
            if len(self.data) >= end and _END_OF_RECORD.match(self.data, end):
                block = bytes(self.data[len(header) : end])
                del self.data[:end]
                return fields, block
        del self.data[:1]
        return None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Return header fields by lowercase name, or an empty dict if a truncated header runs into the next record's."""
    fields, name = {}, ""
    for line in filter(str.strip, header.decode(errors="replace").split("\n")[1:]):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
            continue
        raw_name, colon, value = line.partition(":")
        name = raw_name.strip().lower()
        if (not colon and "warc/" in name) or (
            name in fields and name in _NON_REPEATABLE_FIELDS
        ):
            return {}
        fields[name] = value.strip()
    return fields


def _parse_records(pieces: Iterable[bytes | None]) -> Iterator[Record | None]:
    for is_gap, contiguous_pieces in groupby(pieces, lambda piece: piece is None):
        if is_gap:
            yield None
            continue
        buffer = _LookaheadBuffer(contiguous_pieces)
        while buffer.has(1):
            if not buffer.skip_to_version_line():
                yield None
            if buffer.data:
                yield buffer.take_record()


def read_records(pieces: Iterable[bytes | None]) -> Iterator[Record | None]:
    """Yield each record's fields (by lowercase name) and block from an archive's bytes, where None marks a gap.

    Yields a single None for each corrupt region and resumes at the next version line. A record embedded
    in a corrupt record is therefore parsed as a separate record.
    """
    for is_corrupt, records in groupby(
        _parse_records(pieces), lambda record: record is None
    ):
        yield from [None] if is_corrupt else records


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTML response with chunked transfer encoding, or only its headers if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_http_payload(response: bytes) -> bytes | None:
    """Return the response body without chunk sizes, chunk extensions or trailers, or None if its framing is invalid."""
    header_terminator = _END_OF_HEADER.search(response)
    if not header_terminator:
        return None
    if not _IS_CHUNKED.search(response, 0, header_terminator.end()):
        return response[header_terminator.end() :]
    chunks, delimiter = [], header_terminator
    while delimiter and (
        chunk_header := _CHUNK_HEADER.match(response, delimiter.end())
    ):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        end = min(chunk_header.end() + size, len(response))
        chunks.append(response[chunk_header.end() : end])
        delimiter = _LINE_END.match(response, end)
    return None
