"""Find and parse WARC records in a byte range of an uncompressed or per-record gzipped file."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
# Cap the line count, or each false match in a payload of header-like lines would scan them all.
_FIELD_LINES = re.compile(rb"(?:(?:[^\x00-\x20:/]++:|[ \t])[^\r\n]*+\r\n){0,1000}+")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_LENGTH_FIELD = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE)
_MAX_MAGIC_BYTES = 12
_BUFFER_BYTES = 4 << 20
_INITIAL_READ_BYTES = 1 << 10


@dataclass(frozen=True)
class Record:
    """A WARC record: header ``fields`` keyed by lowercase name, and the content ``block``."""

    fields: dict[str, str]
    block: bytes

    def http_head_and_payload(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP header (None if absent) and raw, undecoded payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode(errors="replace"), payload


def _find_block_span(data: bytes) -> tuple[int, int] | None:
    """Return the block's span if ``data`` starts with a complete header with a Content-Length."""
    if version := _VERSION_LINE.match(data):
        end = _FIELD_LINES.match(data, version.end()).end()
        if data.startswith(b"\r\n", end) and (
            length := _LENGTH_FIELD.search(data, 0, end)
        ):
            return end + 2, end + 2 + int(length[1])
    return None


class Archive:
    """A single-buffer WARC file reader for any Arrow filesystem that supports range reads."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), ":/@")
        )
        self._file = filesystem.open_input_file(path)
        self.size = self._file.size()
        self._buffer = b""
        self._buffer_start = 0
        self._gzipped = bool(self.size and _GZIP_MEMBER.match(self._file.read_at(3, 0)))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def _read(self, start: int, length: int) -> bytes:
        """Read a byte range, refilling the buffer on a miss. Small misses bypass the buffer."""
        length = min(length, self.size - start)
        buffer_offset = start - self._buffer_start
        if length <= 0:
            return b""
        if not 0 <= buffer_offset <= len(self._buffer) - length:
            if length < _INITIAL_READ_BYTES:
                return self._file.read_at(length, start)
            self._buffer = self._file.read_at(
                min(max(length, _BUFFER_BYTES), self.size - start), start
            )
            self._buffer_start, buffer_offset = start, 0
        return self._buffer[buffer_offset : buffer_offset + length]

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at ``offset`` and return its data and end offset.

        The data is empty if the member is corrupt, truncated or can't be a WARC record.
        """
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        end = offset
        try:
            while not decompressor.eof and (
                chunk := self._read(end, 16 * _INITIAL_READ_BYTES)
            ):
                parts.append(decompressor.decompress(chunk))
                end += len(chunk)
                if not b"WARC/".startswith(parts[0][:5]):
                    return b"", offset
        except zlib.error:
            return b"", offset
        return b"".join(parts) if decompressor.eof else b"", end - len(
            decompressor.unused_data
        )

    def _successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no valid record starts at ``offset``."""
        if self._gzipped:
            data, end = self._inflate(offset)
            span = _find_block_span(data)
            return end if span and data[span[1] :] == _BLANK_LINE else None
        data = self._read(offset, _INITIAL_READ_BYTES)
        # Keep reading until a complete non-header line follows the header.
        while (
            data.find(b"\n", _FIELD_LINES.match(data, data.find(b"\n") + 1).end()) < 0
        ):
            if offset + len(data) == self.size:
                return None
            data = self._read(offset, 4 * len(data))
        span = _find_block_span(data)
        is_terminated = (
            span and self._read(offset + span[1], len(_BLANK_LINE)) == _BLANK_LINE
        )
        return offset + span[1] + len(_BLANK_LINE) if is_terminated else None

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, successor)`` for each candidate record that starts in the range.

        Records embedded in another record's payload are also candidates.
        """
        magic = _GZIP_MEMBER if self._gzipped else _VERSION_LINE
        for offset in range(start, end, _BUFFER_BYTES):
            size = min(_BUFFER_BYTES, end - offset)
            for match in magic.finditer(self._read(offset, size + _MAX_MAGIC_BYTES)):
                if match.start() < size and (
                    successor := self._successor(offset + match.start())
                ):
                    yield offset + match.start(), successor

    def record(self, offset: int, successor: int) -> Record:
        """Parse the record for an offset pair returned by :meth:`candidates`."""
        data = (
            self._inflate(offset)[0]
            if self._gzipped
            else self._read(offset, successor - offset)
        )
        start, end = _find_block_span(data)
        lines = _FOLDED_LINE.sub(" ", data[:start].decode(errors="replace")).split(
            "\r\n"
        )[1:-2]
        fields = (line.partition(":") for line in lines)
        return Record(
            {name.lower(): value.strip(" \t") for name, _, value in fields},
            data[start:end],
        )
