"""Decompress multi-member gzip files, resuming at the next member when one is corrupt."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

# A gzip member starts with two magic bytes followed by the deflate compression method ID (RFC 1952).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, so one read decompresses to at most several megabytes.
_READ_BYTES = 8 << 10
_MAX_BUFFERED_BYTES = 1 << 20


def _inflate_member(file: io.BufferedReader) -> Iterator[bytearray]:
    """Yield decompressed chunks of the member at the current offset, then seek to the end of that member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = bytearray()
    while not decompressor.eof and (data := file.read(_READ_BYTES)):
        if len(buffer) >= _MAX_BUFFERED_BYTES:
            yield buffer
            buffer = bytearray()
        buffer += decompressor.decompress(data)
    yield buffer
    if not decompressor.eof:
        raise zlib.error("the member is cut off")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_next_member(file: io.BufferedReader, position: int) -> None:
    """Seek to the first candidate gzip header at or after ``position``, or to EOF if there is none."""
    file.seek(position)
    buffer = b""
    while data := file.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + data
        if (magic_offset := buffer.find(_GZIP_MAGIC)) >= 0:
            file.seek(magic_offset - len(buffer), io.SEEK_CUR)
            return


def inflate_members(file: io.BufferedReader) -> Iterator[bytearray | None]:
    """Yield decompressed chunks of a seekable file, with None marking each point where data was lost.

    A member's final chunk (up to about a megabyte, so all of a typical member) is yielded only after its checksum
    is verified. A truncated file yields the data available. Null bytes between members are skipped as padding.
    """
    while first_byte := file.read(1):
        if first_byte == b"\0":
            continue
        member_start = file.seek(-1, io.SEEK_CUR)
        try:
            yield from _inflate_member(file)
        except zlib.error:
            yield None
            _seek_next_member(file, member_start + 1)
