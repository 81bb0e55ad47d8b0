"""Serialise and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each.

A record consists of a version line, headers, a blank line, a block of Content-Length bytes and two
CRLFs. Like some crawlers, the writer stores each member's size in the gzip extra field `sl`, which
lets readers skip a block without decompressing it.
"""

import struct
import zlib
from collections.abc import Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# Deflate, FEXTRA set, no mtime, unknown OS; the 12-byte extra field holds the 8-byte `sl` subfield.
_GZIP_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_HEADER_STEP, _BLOCK_STEP = 512, 1 << 15


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or contains data other than WARC records."""


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, percent-encoding line breaks that would terminate a header early."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    lines = (field.replace("\r", "%0D").replace("\n", "%0A") for field in fields)
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    sizes = struct.pack(
        "<II",
        len(_GZIP_MEMBER_HEADER) + 8 + len(compressed) + len(trailer),
        len(record),
    )
    return b"".join([_GZIP_MEMBER_HEADER, sizes, compressed, trailer])


class RecordReader:
    """Streaming reader for the WARC records in the byte range [start, stop) of a file.

    After `next_headers`, call either `read` or `skip` to consume the record's content block.
    """

    def __init__(self, source: BinaryIO, start: int, stop: int):
        source.seek(start)
        self._compressed = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._source = source
        self._place = start
        self._stop = stop
        self._buffer = bytearray()
        self._inflater = None
        # End offset and remaining uncompressed bytes of the current gzip member, if it has `sl`.
        self._member_end = self._member_rest = 0

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers keyed by lowercase name, or None if no records remain."""
        while self._buffer[:1] in b"\r\n":
            self._buffer = self._buffer.lstrip(b"\r\n")
            if not self._buffer and not self._fill(_HEADER_STEP):
                return None
        self._require(len(b"WARC/"))
        if not self._buffer.startswith(b"WARC/"):
            raise CorruptArchiveError(f"no record starts before byte {self._place}")
        search_start = 0
        while (header_end := self._buffer.find(BLANK_LINE, search_start)) < 0:
            search_start = len(self._buffer) - len(BLANK_LINE)
            self._require(len(self._buffer) + 1)
        headers = _parse_headers(self.read(header_end + len(BLANK_LINE)))
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(
                f"the record before byte {self._place} has no length"
            )
        return headers

    def read(self, size: int) -> bytes:
        self._require(size)
        block = bytes(self._buffer[:size])
        del self._buffer[:size]
        return block

    def skip(self, size: int) -> None:
        while (remaining := size - len(self._buffer)) > 0:
            size, self._buffer = remaining, bytearray()
            if not self._compressed:
                return self._jump(self._place + remaining)
            if self._member_end and self._member_rest == remaining + len(BLANK_LINE):
                return self._jump(self._member_end)
            self._require(min(remaining, _BLOCK_STEP))
        del self._buffer[:size]

    def _jump(self, offset: int) -> None:
        if offset > self._stop:
            raise CorruptArchiveError(
                f"the last record is cut off at byte {self._stop}"
            )
        self._place, self._inflater = offset, None

    def _require(self, size: int) -> None:
        while (remaining := size - len(self._buffer)) > 0:
            if not self._fill(min(remaining + _HEADER_STEP, _BLOCK_STEP)):
                raise CorruptArchiveError(
                    f"the last record is cut off at byte {self._stop}"
                )

    def _fill(self, max_bytes: int) -> bool:
        """Fill the buffer from up to `max_bytes` of the file. Return False at end of input."""
        self._source.seek(self._place)
        data = self._source.read(min(max_bytes, self._stop - self._place))
        if not data or not self._compressed:
            self._place += len(data)
            self._buffer += data
            return bool(data)
        if self._inflater is None:
            self._open_member(data)
        try:
            decompressed = self._inflater.decompress(data)
        except zlib.error as exc:
            raise CorruptArchiveError(f"{exc} after byte {self._place}") from exc
        self._place += len(data) - len(self._inflater.unused_data)
        self._member_rest -= len(decompressed)
        self._buffer += decompressed
        if self._inflater.eof:
            self._inflater = None
        return True

    def _open_member(self, header: bytes) -> None:
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        self._member_end = 0
        sizes = header[len(_GZIP_MEMBER_HEADER) : len(_GZIP_MEMBER_HEADER) + 8]
        if (
            len(sizes) == 8
            and header[3] & 4
            and header[12:16] == _GZIP_MEMBER_HEADER[12:16]
        ):
            member_size, self._member_rest = struct.unpack("<II", sizes)
            self._member_end = self._place + member_size if member_size else 0


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated fields with commas."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    headers = {}
    for line in text.split("\r\n")[1:-2]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
