"""Encode and parse WARC records (ISO 28500), stored uncompressed or as one gzip member each."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 4096
_MAX_HEADER_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A parsed WARC record. Header names in ``fields`` are lowercase."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode(fields: Mapping[str, str], block: bytes, compressed: bool) -> bytes:
    lines = [
        "WARC/1.1",
        *map(": ".join, fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compressed else record


class ArchiveReader:
    """Random-access reader for the records of an open WARC file.

    The byte range from ``start`` to ``stop`` is prefetched, because each read from remote storage
    is a separate request.
    """

    def __init__(self, file: pa.NativeFile, start: int = 0, stop: int = 0) -> None:
        self._file, self.size = file, file.size()
        self._start = start
        self._held = file.read_at(stop - start, start) if stop else b""
        self.compressed = self._bytes_at(0, len(GZIP_MAGIC)) == GZIP_MAGIC

    def magic_offsets(self, start: int, stop: int) -> list[int]:
        """Return the offsets in ``[start, stop)`` where a record's magic bytes begin."""
        magic = GZIP_MAGIC if self.compressed else PLAIN_MAGIC
        data = self._bytes_at(start, stop - start + len(magic) - 1)
        offsets = []
        pos = -1
        while (pos := data.find(magic, pos + 1)) >= 0:
            offsets.append(start + pos)
        return offsets

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or ``None`` if it is not valid."""
        if self.compressed:
            member = self._member_at(offset)
            return (
                member[1]
                if member and member[0].successor(0) == member[0].size
                else None
            )
        if not (header := self._header_at(offset)):
            return None
        block_end = header[2]
        is_terminated = self._bytes_at(block_end, len(_BLANK_LINE)) == _BLANK_LINE
        return block_end + len(_BLANK_LINE) if is_terminated else None

    def record_at(self, offset: int) -> WarcRecord:
        """Read the record at ``offset``, which must be valid according to ``successor``."""
        if self.compressed:
            return self._member_at(offset)[0].record_at(0)
        fields, block_start, block_end = self._header_at(offset)
        return WarcRecord(fields, self._bytes_at(block_start, block_end - block_start))

    def _bytes_at(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if 0 <= (pos := offset - self._start) <= len(self._held) - length:
            return self._held[pos : pos + length]
        return self._file.read_at(length, offset)

    def _header_at(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Return the header fields and the block's start and end offsets, or ``None`` if invalid."""
        for length in (_READ_BYTES, _MAX_HEADER_BYTES):
            header, terminator, _ = self._bytes_at(offset, length).partition(
                _BLANK_LINE
            )
            if terminator:
                break
        if not terminator or not header.startswith(PLAIN_MAGIC):
            return None
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        length = fields.get("content-length", "")
        if not (length.isdecimal() and len(length) < 20):
            return None
        block_start = offset + len(header) + len(_BLANK_LINE)
        return fields, block_start, block_start + int(length)

    def _member_at(self, offset: int) -> tuple[ArchiveReader, int] | None:
        """Decompress a gzip member with the WARC magic; return a reader and the member's end."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            data = self._bytes_at(offset, _READ_BYTES + len(content) // 4)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
                return None
            offset += len(data)
        return ArchiveReader(pa.BufferReader(content)), offset - len(
            decompressor.unused_data
        )
