"""Encode WARC records and read them lazily, so unneeded content blocks are cheap to skip."""

import math
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
# Archives store raw HTTP messages, and some servers end lines with a bare LF instead of CRLF.
HEAD_END = re.compile(rb"\n\r?\n")
READ_AHEAD = 512
SKIP_CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 24

# A gzip header with one extra field, "ML", which stores the member's compressed and uncompressed
# sizes so a reader can seek past it. Other readers ignore the field.
GZIP_MAGIC = b"\x1f\x8b"
GZIP_HEADER = GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00ML\x08\x00"
UINT32_PAIR = struct.Struct("<II")
GZIP_LEVEL = 1


class ArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header must not contain a line break")
    head = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member, as used in ``.warc.gz`` files."""
    compressed = zlib.compress(record, GZIP_LEVEL, -zlib.MAX_WBITS)
    lengths = UINT32_PAIR.pack(
        len(GZIP_HEADER) + len(compressed) + 2 * UINT32_PAIR.size, len(record)
    )
    return b"".join(
        [
            GZIP_HEADER,
            lengths,
            compressed,
            UINT32_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


def parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header section into its start line and fields keyed by lowercase name.

    Folded lines are unfolded, and the values of a repeated field are joined with commas.
    """
    text = head.decode(errors="replace").replace("\r\n", "\n")
    start_line, *lines = (
        text.replace("\n ", " ").replace("\n\t", " ").strip("\n").split("\n")
    )
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


class RecordReader:
    """Iterates over the record headers of an uncompressed or gzipped archive.

    The current record's block can be read partially or in full before advancing. Unread bytes and
    extra blank lines between records are skipped.
    """

    def __init__(self, file: BinaryIO):
        is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        self._source = _GzipSource(file) if is_gzip else _PlainSource(file)
        self._buffer, self._block_left = b"", 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while head := self._through_blank_line(MAX_HEADER_BYTES):
            if head.isspace():
                continue
            version, headers = parse_head(head)
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ArchiveError(f"expected a WARC header, found {head[:40]!r}")
            self._block_left = int(headers["content-length"])
            yield headers
            self._skip(self._block_left + len(BLANK_LINE))

    def read_head(self) -> bytes:
        """Read the block through its first blank line, which terminates the HTTP headers."""
        head = self._through_blank_line(self._block_left)
        self._block_left -= len(head)
        return head

    def read_rest(self) -> bytes:
        """Read the remainder of the current block."""
        chunks = [self._take(self._block_left)]
        remaining = self._block_left
        while remaining := remaining - len(chunks[-1]):
            chunks.append(self._source.read(remaining))
            if not chunks[-1]:
                raise ArchiveError("the archive ends inside a record")
        self._block_left = 0
        return b"".join(chunks)

    def _through_blank_line(self, limit: int) -> bytes:
        while (
            not (match := HEAD_END.search(self._buffer, 0, limit))
            and len(self._buffer) < limit
        ):
            if not (chunk := self._source.read(max(READ_AHEAD, len(self._buffer)))):
                break
            self._buffer += chunk
        return self._take(match.end() if match else limit)

    def _take(self, size: int) -> bytes:
        data, self._buffer = self._buffer[:size], self._buffer[size:]
        return data

    def _skip(self, size: int) -> None:
        self._source.skip(size - len(self._take(size)))


class _PlainSource:
    def __init__(self, file: BinaryIO):
        self._file, self._size = file, file.seek(0, 2)
        file.seek(0)

    def read(self, size: int) -> bytes:
        return self._file.read(size)

    def skip(self, size: int) -> None:
        self._go_to(self._file.tell() + size)

    def _go_to(self, position: int) -> None:
        if position > self._size:
            raise ArchiveError("the archive ends inside a record")
        self._file.seek(position)


class _GzipSource(_PlainSource):
    """Decompresses on demand.

    Skips by seeking if the member header stores its length, otherwise by reading and discarding.
    """

    def __init__(self, file: BinaryIO):
        super().__init__(file)
        self._member = None
        self._member_end = 0
        self._member_left = math.inf

    def read(self, size: int) -> bytes:
        while self._member or self._open_member():
            compressed = self._member.unconsumed_tail or self._file.read(
                max(size, READ_AHEAD)
            )
            data = self._member.decompress(compressed, size)
            self._member_left -= len(data)
            if self._member.eof:
                self._close_member(self._file.tell() - len(self._member.unused_data))
            elif not compressed and not data:
                raise ArchiveError("the archive ends inside a gzip member")
            if data:
                return data
        return b""

    def skip(self, size: int) -> None:
        while size:
            if self._member and self._member_left <= size:
                size -= self._member_left
                self._close_member(self._member_end)
            elif discarded := self.read(min(size, SKIP_CHUNK_BYTES)):
                size -= len(discarded)
            else:
                raise ArchiveError("the archive ends inside a record")

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(len(GZIP_HEADER) + UINT32_PAIR.size)
        if not header:
            return False
        self._file.seek(start)
        self._member, self._member_left = (
            zlib.decompressobj(zlib.MAX_WBITS | 16),
            math.inf,
        )
        if header[: -UINT32_PAIR.size] == GZIP_HEADER:
            length, self._member_left = UINT32_PAIR.unpack(header[-UINT32_PAIR.size :])
            self._member_end = start + length
        return True

    def _close_member(self, end: int) -> None:
        self._member = None
        self._go_to(end)
