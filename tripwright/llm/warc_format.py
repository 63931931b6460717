"""Serialize and parse WARC 1.1 records (ISO 28500), with recovery from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from tripwright.llm.byte_source import MAX_MATCH_BYTES, ByteSource

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(RECORD_END + b"|\n" + _VERSION_LINE.pattern)
_HEADER_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 16 * 1024


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A validated record and its byte range in the file. Header names are lowercase."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(RECORD_END)[2]
        return self.block


@dataclass(frozen=True)
class CorruptRange:
    """A byte range that could not be parsed as a record, with its first validation error."""

    start: int
    stop: int
    reason: str


@dataclass(frozen=True)
class RecoveredExtent:
    """The byte span from a range's first valid gzip member or record through its last."""

    start: int
    stop: int


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the content length and block digest headers."""
    integrity_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **integrity_headers}.items()
    )
    record = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + RECORD_END
    if len(record) > MAX_RECORD_BYTES:
        raise ValueError(f"a record of {len(record)} bytes could not be read back")
    return record


def recover_records(
    data: bytes, max_member_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of an uncompressed, gzipped or mixed file, in order.

    After a validation error, scanning for the next valid gzip member or record resumes at the next
    byte rather than at the corrupt record's declared end. Records and corrupt ranges inside a valid
    gzip member are reported with the offsets of the whole member.
    """
    items = recover_records_in_range(
        ByteSource.of(data), 0, len(data), max_member_bytes
    )
    return (item for item in items if not isinstance(item, RecoveredExtent))


def recover_records_in_range(
    source: ByteSource, begin: int, end: int, max_member_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange | RecoveredExtent]:
    """Yield the records that start in ``[begin, end)`` and any corrupt range following each.

    Both may extend past ``end``. Bytes before the first record therefore belong to an earlier
    range, and are reported as corrupt only when ``begin`` is 0. If the range contains any valid
    data, its ``RecoveredExtent`` is yielded last.
    """
    offset, gap, extent = begin, None, None
    while offset < (
        limit := source.size if extent or not begin else min(end, source.size)
    ):
        try:
            items, stop = _read_at(source, offset, max_member_bytes)
        except CorruptRecordError as error:
            if extent or not begin:
                gap = gap or (offset, str(error))
            offset = source.find(_RECORD_START, offset + 1, limit)
            continue
        if offset >= end:
            break
        if gap:
            yield CorruptRange(gap[0], offset, gap[1])
        yield from items
        offset, gap, extent = (
            stop,
            None,
            RecoveredExtent(extent.start if extent else offset, stop),
        )
    if gap:
        yield CorruptRange(gap[0], offset, gap[1])
    if extent:
        yield extent


def _read_at(
    source: ByteSource, offset: int, max_member_bytes: int
) -> tuple[list[Record | CorruptRange], int]:
    if not source.has(GZIP_MAGIC, offset):
        record = _parse_record(source, offset)
        return [record], record.stop
    if not max_member_bytes:
        raise CorruptRecordError("nested gzip member")
    content, stop = _decompress_member(source, offset, max_member_bytes)
    return [
        (
            CorruptRange(offset, stop, f"inside member: {item.reason}")
            if isinstance(item, CorruptRange)
            else Record(offset, stop, item.headers, item.block)
        )
        for item in recover_records(content, 0)
    ], stop


def _decompress_member(
    source: ByteSource, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Return the CRC-verified content of the gzip member at ``offset``, and its end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := source.read(offset, _READ_BYTES)):
            raise CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError("oversized gzip member")
    return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_record(source: ByteSource, offset: int) -> Record:
    version = _VERSION_LINE.match(source.read(offset, MAX_MATCH_BYTES))
    if not version:
        raise CorruptRecordError("no version line")
    header_end = source.find(_HEADER_END, offset, offset + MAX_RECORD_BYTES)
    if not source.has(RECORD_END, header_end):
        raise CorruptRecordError("unfinished header")
    headers = _parse_headers(source.read(offset, header_end - offset)[version.end() :])
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("bad length")
    block_start = header_end + len(RECORD_END)
    length = int(headers["content-length"])
    stop = block_start + length + len(RECORD_END)
    if not source.has(RECORD_END, block_start + length):
        raise CorruptRecordError(
            "truncated record" if stop > source.size else "wrong length"
        )
    block = source.read(block_start, length)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise CorruptRecordError("wrong block digest")
    return Record(offset, stop, headers, block)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        # A truncated header runs into the next record's header, which produces duplicate fields.
        is_duplicate = name.lower() in _REQUIRED_HEADERS and name.lower() in headers
        if not colon or not _HEADER_NAME.fullmatch(name) or is_duplicate:
            raise CorruptRecordError("malformed header")
        headers[name.lower()] = value.strip(" \t")
    if not all(name in headers for name in _REQUIRED_HEADERS):
        raise CorruptRecordError("missing header")
    return headers


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. Return True if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32.rstrip("="))
