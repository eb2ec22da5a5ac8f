"""Encode WARC 1.1 records as gzip members, and read them starting from any byte offset in an archive."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/1."
_MAX_HEADER_BYTES = 1 << 24
# Maximum size of a stored (uncompressed) deflate block, including its header.
_MAX_STORED_BLOCK_BYTES = 65_535 + 5
_READ_BYTES, _BUFFER_BYTES = 1 << 13, 1 << 21


class CorruptArchiveError(OSError):
    """Raised when an archive is not a contiguous sequence of gzip members with one record each."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a single gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header.encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        level,
        _GZIP_WBITS,
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields of a WARC or HTTP header, skipping its first line."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


class ArchiveReader:
    """Buffered reader for an open WARC archive."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def records_starting_in(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``. Ranges that partition the file yield each record once.

        Each range also verifies that the next range can find its first record, so corruption is never silently skipped.
        """
        end = min(end, self._size)
        pos = (
            next(filter(self._starts_member, self._magic_in(start, end)), None)
            if start
            else 0
        )
        if pos is None:
            return
        while pos < end and (record := self._record_at(pos)):
            yield record
            pos = record.end
        if not self._starts_member(pos):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or soon after byte {pos}."
            )

    def _read(self, pos: int) -> bytes:
        offset = pos - self._buffered_from
        if offset < 0 or offset + min(_READ_BYTES, self._size - pos) > len(
            self._buffer
        ):
            self._buffer, self._buffered_from, offset = (
                self._file.read_at(_BUFFER_BYTES, pos),
                pos,
                0,
            )
        return self._buffer[offset : offset + _READ_BYTES]

    def _magic_in(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES - len(GZIP_MAGIC) + 1):
            positions = (
                chunk_start + match.start()
                for match in re.finditer(GZIP_MAGIC, self._read(chunk_start))
            )
            yield from (pos for pos in positions if pos < end)

    def _starts_member(self, pos: int) -> bool:
        """Return whether ``pos`` is the start of a top-level gzip member or the end of the archive.

        One valid record is not enough, because a payload may be a nested archive that deflate stores uncompressed.
        Nested records are interrupted within the length of one stored block, whereas top-level records are contiguous.
        """
        lookahead_end = min(pos + _MAX_STORED_BLOCK_BYTES, self._size)
        while pos < lookahead_end and (record := self._record_at(pos)):
            pos = record.end
        return pos >= lookahead_end

    def _record_at(self, start: int) -> WarcRecord | None:
        """Decode the record at ``start``, returning None as soon as its header, length or checksum proves invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        pos = start
        fields = None
        header_size = 0
        size = _MAX_HEADER_BYTES
        while not decompressor.eof:
            compressed = self._read(pos)
            pos += len(compressed)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if fields is None and HEADER_TERMINATOR in data:
                header_size = data.index(HEADER_TERMINATOR) + len(HEADER_TERMINATOR)
                fields = parse_header_fields(
                    data[: header_size - len(HEADER_TERMINATOR)]
                )
                if not fields.get("content-length", "").isdecimal():
                    return None
                size = (
                    header_size + int(fields["content-length"]) + len(HEADER_TERMINATOR)
                )
            if (
                not compressed
                or len(data) > size
                or not _VERSION_PREFIX.startswith(data[: len(_VERSION_PREFIX)])
            ):
                return None
        if fields is None or len(data) != size:
            return None
        return WarcRecord(
            start,
            pos - len(decompressor.unused_data),
            fields,
            bytes(data[header_size : -len(HEADER_TERMINATOR)]),
        )
