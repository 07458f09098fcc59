"""Reader for legacy ARC files (version 1 or 2, uncompressed or gzipped).

Each record starts with a header line whose last field is the length of the content block that follows. The first
record has a ``filedesc:`` URL and specifies the version, which determines the fields of the remaining headers.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import BinaryIO

# Old crawlers left spaces in URLs and content types, so the pattern is anchored on the IP address and date.
_HEADER_PREFIX = r"(?P<url>.+?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8}(?:[0-9]{2}){0,3}) (?P<content_type>.*?)"
_VERSION_2_FIELDS = r" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>[0-9]+|-) (?P<filename>\S+)"
_HEADER_SUFFIX = r" (?P<length>[0-9]{1,18})\s*"
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _VERSION_2_FIELDS + _HEADER_SUFFIX),
}

_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """A parsed record or a corrupt section of the file. ``offset`` is in uncompressed bytes.

    ``fault`` is ``truncated`` if the block is shorter than its declared length, and ``unreadable_header`` or
    ``broken_compression`` for a corrupt section with no header.
    """

    offset: int
    header: dict[str, str] = field(default_factory=dict)
    captured_at: datetime | None = None
    block: bytes = b""
    fault: str | None = None


def open_decompressed(content: bytes) -> BinaryIO:
    """Open a decompressed stream over content that is uncompressed, gzipped as a whole or gzipped per record."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an untrusted length cannot trigger a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_capture_time(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}Z")
    except ValueError:
        return None


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file. After a malformed header, parsing resumes at the next valid one."""
    stream = open_decompressed(content)
    version = 1
    offset = 0
    resyncing = False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            is_file_header = line.startswith(b"filedesc:")
            # The version 1 pattern also matches version 2 lines, so it can parse the first line of any file.
            fields = HEADER_PATTERNS[1 if is_file_header else version].fullmatch(
                line.decode(errors="replace")
            )
            if fields and (captured_at := _parse_capture_time(fields["date"])):
                block, resyncing = read_block(stream, int(fields["length"])), False
                if is_file_header:
                    version = 2 if block.startswith(b"2 ") else 1
                fault = "truncated" if len(block) < int(fields["length"]) else None
                yield ArcRecord(offset, fields.groupdict(), captured_at, block, fault)
                offset += len(block)
            elif line.strip() and not resyncing:
                resyncing = True
                yield ArcRecord(offset, fault="unreadable_header")
            offset += len(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, fault="broken_compression")
