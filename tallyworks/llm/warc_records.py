"""Serialize WARC records (ISO 28500) and recover them from possibly corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_START_BYTES = len(_VERSION_LINES[0])
_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 2**24
_STEP_BYTES = 2**13
_BUFFER_BYTES = 2**20

ReadFn = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Record:
    """A valid record with lowercase field names, and its byte range or that of its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range in which no valid record starts, with the validation error at its first byte."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_sha1(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, adding its length and block digest. Gzip it unless the level is None."""
    digest = format_sha1(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    record = b"".join([_VERSION_LINES[0], header, _BLANK_LINE, block, _BLANK_LINE])
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_FORMAT)
    return compressor.compress(record) + compressor.flush()


def _check_digest(declared_digest: str, block: bytes) -> None:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if value.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError("wrong block digest")


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = [line.split(":", 1) for line in unfolded.split("\r\n")]
    fields = {pair[0].lower(): pair[-1].strip(" \t") for pair in pairs}
    # A truncated header runs into the next one, which shows up as a duplicate field.
    mandatory = sorted(
        pair[0].lower() for pair in pairs if pair[0].lower() in _MANDATORY_FIELDS
    )
    if min(map(len, pairs)) < 2 or mandatory != sorted(_MANDATORY_FIELDS):
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _read_plain_record(read: ReadFn, start: int, max_bytes: int) -> Record:
    buffer = read(start, _STEP_BYTES)
    if not buffer.startswith(_VERSION_LINES):
        raise _CorruptRecordError("no version line")
    while (header_bytes := buffer.find(_BLANK_LINE)) < 0:
        chunk = read(start + len(buffer), len(buffer))
        if not chunk or len(buffer) >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("malformed header")
        buffer += chunk
    fields = _parse_fields(buffer[_START_BYTES:header_bytes])
    block_start = start + header_bytes + len(_BLANK_LINE)
    block_bytes = int(fields["content-length"])
    if block_bytes > max_bytes:
        raise _CorruptRecordError("too large")
    if read(block_start + block_bytes, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    block = read(block_start, block_bytes)
    _check_digest(fields.get("warc-block-digest", ""), block)
    return Record(
        start, block_start + block_bytes + len(_BLANK_LINE) - start, fields, block
    )


def _read_gzip_member(read: ReadFn, start: int, max_bytes: int) -> list[Record]:
    decompressor, content, position = (
        zlib.decompressobj(_GZIP_FORMAT),
        bytearray(),
        start,
    )
    while not decompressor.eof:
        compressed = read(position, _STEP_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("too large")
        position += len(compressed)

    length = position - len(decompressor.unused_data) - start
    records = []
    offset = 0
    while offset < len(content) or not records:
        record = _read_plain_record(
            lambda pos, count: bytes(content[pos : pos + count]), offset, max_bytes
        )
        records.append(Record(start, length, record.fields, record.block))
        offset += record.length
    return records


def _make_buffered_reader(file: pa.NativeFile) -> ReadFn:
    size, buffer_start, buffer = file.size(), 0, b""

    def read(start: int, count: int) -> bytes:
        nonlocal buffer_start, buffer
        stop = min(start + count, size)
        if start >= stop:
            return b""
        if start < buffer_start or stop > buffer_start + len(buffer):
            buffer_start, buffer = start, file.read_at(
                min(max(count, _BUFFER_BYTES), size - start), start
            )
        return buffer[start - buffer_start : stop - buffer_start]

    return read


def _find_next_start(read: ReadFn, position: int, size: int) -> int:
    for start in range(position, size, _STEP_BYTES):
        match = _START.search(read(start, _STEP_BYTES + _START_BYTES))
        if match:
            return start + match.start()
    return size


def recover_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield an archive's records and corrupt ranges in order. Together they cover every byte.

    After a validation failure, the scan for a gzip member or version line resumes one byte past the
    start of the failed record. It never skips by the declared length, which may itself be corrupt.
    """
    read = _make_buffered_reader(file)
    size = file.size()
    position, last_valid_end, problem = 0, 0, None
    while position < size:
        try:
            if read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                records = _read_gzip_member(read, position, max_record_bytes)
            else:
                records = [_read_plain_record(read, position, max_record_bytes)]
        except _CorruptRecordError as error:
            problem = problem or str(error)
            position = _find_next_start(read, position + 1, size)
            continue
        if problem:
            yield CorruptRange(last_valid_end, position - last_valid_end, problem)
        yield from records
        last_valid_end = position = position + records[0].length
        problem = None
    if problem:
        yield CorruptRange(last_valid_end, size - last_valid_end, problem)
