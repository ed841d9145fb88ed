"""WARC record (ISO 28500) serialisation, and a parser that resumes after corrupt segments."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

END_OF_HEADER = END_OF_RECORD = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = 10
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 24
_BUFFER_BYTES = 4 << 20


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


class ArchiveSegment(NamedTuple):
    """A byte range of an archive, with its ``record`` or, if quarantined, the first ``problem`` found in it."""

    offset: int
    length: int
    record: WarcRecord | None
    problem: str | None


class _CorruptRecordError(Exception):
    """Raised when no valid record or gzip member starts at the given offset."""


def serialise_record(
    fields: Mapping[str, object], block: bytes, *, gzip_level: int | None
) -> bytes:
    """Serialise a record with its length and block digest, as its own gzip member unless ``gzip_level`` is None."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    record = b"".join([header.encode(), END_OF_HEADER, block, END_OF_RECORD])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def parse_digest(labelled_digest: str) -> tuple[str, bytes] | None:
    """Parse a hex or Base32 digest such as ``sha1:...`` into (algorithm, value), or None if invalid or unsupported."""
    algorithm, _, value = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except ValueError:
        return None


def scan_archive(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[ArchiveSegment]:
    """Yield an archive's valid records and quarantined gaps in order, covering the whole file.

    A gzip member must decompress and pass its checksum. A record must have a version line, the mandatory fields, its
    declared length and a matching block digest. After a failure, scanning resumes at the next valid gzip member or
    record. Segments read from a gzip member report that member's offset and length.
    """
    return _scan_segments(_BufferedFile(file), _START_MARKER, max_record_bytes)


class _BufferedFile:
    """Buffered random-access reader that avoids loading a remote or large file in full."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, at: int, length: int) -> bytes:
        end = min(at + length, self.size)
        if at < end and not self._start <= at <= end <= self._start + len(self._buffer):
            self._start, self._buffer = at, self._file.read_at(
                min(max(length, _BUFFER_BYTES), self.size - at), at
            )
        return self._buffer[at - self._start : end - self._start] if at < end else b""

    def pieces(self, at: int, overlap: int = 0) -> Iterator[tuple[int, bytes]]:
        """Yield (offset, chunk) pairs of increasing chunk size, starting from offset ``at``."""
        step = 1 << 12
        while at < self.size:
            yield at, self.read(at, step + overlap)
            at = at + step
            step = min(2 * step, _BUFFER_BYTES // 4)

    def find(
        self, pattern: re.Pattern[bytes], at: int, search_limit: int | None = None
    ) -> int | None:
        for offset, chunk in self.pieces(at, _MAX_START_MARKER_BYTES):
            if match := pattern.search(chunk):
                return offset + match.start()
            if search_limit is not None and offset - at > search_limit:
                break
        return None


def _scan_segments(
    reader: _BufferedFile, marker: re.Pattern[bytes], max_record_bytes: int
) -> Iterator[ArchiveSegment]:
    at, gap_start, problem = 0, 0, None
    while at < reader.size:
        try:
            if (
                marker is _START_MARKER
                and reader.read(at, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                decompressed, end = _decompress_member(reader, at, max_record_bytes)
                segments = _scan_segments(
                    _BufferedFile(pa.BufferReader(decompressed)),
                    _VERSION_LINE,
                    max_record_bytes,
                )
            else:
                record, end = _parse_record(reader, at, max_record_bytes)
                segments = [ArchiveSegment(at, end - at, record, None)]
        except _CorruptRecordError as error:
            problem = problem or str(error)
            at = reader.find(marker, at + 1) or reader.size
            continue
        if problem:
            yield ArchiveSegment(gap_start, at - gap_start, None, problem)
        for segment in segments:
            yield ArchiveSegment(at, end - at, segment.record, segment.problem)
        at, gap_start, problem = end, end, None
    if problem:
        yield ArchiveSegment(gap_start, at - gap_start, None, problem)


def _decompress_member(
    reader: _BufferedFile, at: int, max_bytes: int
) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    for offset, chunk in reader.pieces(at):
        try:
            parts.append(decompressor.decompress(chunk, max_bytes + 1 - size))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        size += len(parts[-1])
        if size > max_bytes:
            raise _CorruptRecordError("oversized gzip member")
        if decompressor.eof and not size:
            raise _CorruptRecordError("empty gzip member")
        if decompressor.eof:
            return b"".join(parts), offset + len(chunk) - len(decompressor.unused_data)
    raise _CorruptRecordError("truncated gzip member")


def _parse_record(
    reader: _BufferedFile, at: int, max_bytes: int
) -> tuple[WarcRecord, int]:
    if not _VERSION_LINE.match(reader.read(at, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    header_end = reader.find(re.compile(END_OF_HEADER), at, _MAX_HEADER_BYTES)
    if header_end is None:
        raise _CorruptRecordError("truncated header")
    fields = _fields(reader.read(at, header_end - at))
    start = header_end + len(END_OF_HEADER)
    length = int(fields["content-length"])
    if reader.read(start + length, len(END_OF_RECORD)) != END_OF_RECORD:
        raise _CorruptRecordError("wrong length")
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = reader.read(start, length)
    digest = parse_digest(fields.get("warc-block-digest", ""))
    if digest and hashlib.new(digest[0], block).digest() != digest[1]:
        raise _CorruptRecordError("wrong block digest")
    return WarcRecord(fields, block), start + length + len(END_OF_RECORD)


def _fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate fields.
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("malformed header")
    return fields
