"""Encode WARC records as gzip members and read them from arbitrary byte ranges of a file."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Magic bytes of a deflated gzip member and of a WARC record, and the header/block terminator.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"

# Maximum number of bytes deflate can store uncompressed before it must insert a block header.
_MAX_STORED_BLOCK_BYTES = 65_535
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 13


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing one WARC record."""


class Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. The start line is skipped."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def encode_gzip_member(
    headers: Mapping[str, object], block: bytes, level: int = _COMPRESSION_LEVEL
) -> bytes:
    record = (
        encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_range(archive: pa.NativeFile, start: int, stop: int) -> Iterator[Record]:
    """Yield the records that start in [start, stop). Adjacent ranges read each record exactly once.

    The first record after the range is then validated the same way its own reader will validate it.
    Corruption that would make that reader silently skip it raises `InvalidRecordError` here.
    """
    size = archive.size()
    candidates = (
        pos
        for pos in _find_gzip_offsets(archive, start, stop)
        if _is_record_boundary(archive, pos)
    )
    offset = next(candidates, size) if start else 0
    while offset < min(stop, size):
        record = _read_record(archive, offset)
        yield record
        offset = record.end
    _validate_record_chain(archive, offset)


def _find_gzip_offsets(archive: pa.NativeFile, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, min(stop, archive.size()), _READ_BYTES):
        chunk = archive.read_at(
            min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1, chunk_start
        )
        match_index = -1
        while (match_index := chunk.find(_GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index


def _is_record_boundary(archive: pa.NativeFile, offset: int) -> bool:
    try:
        _validate_record_chain(archive, offset)
    except InvalidRecordError:
        return False
    return True


def _validate_record_chain(archive: pa.NativeFile, offset: int) -> None:
    """Decode consecutive records from `offset` until EOF or past the maximum stored block size.

    A payload can contain a nested archive that deflate stored uncompressed. Its members look like
    valid records, but decoding fails where the payload or the stored block ends.
    """
    validation_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, archive.size())
    while offset < validation_end:
        offset = _read_record(archive, offset).end


def _read_record(archive: pa.NativeFile, offset: int) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    end = offset
    while not decompressor.eof:
        if not (chunk := archive.read_at(_READ_BYTES + end - offset, end)):
            raise InvalidRecordError(f"the member at byte {offset} is cut short")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError(
                f"no gzip member at byte {offset}: {error}"
            ) from error
        end += len(chunk) - len(decompressor.unused_data)
        if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
            raise InvalidRecordError(f"the member at byte {offset} is no WARC record")
    headers, body = parse_message(bytes(content))
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        raise InvalidRecordError(
            f"the member at byte {offset} doesn't hold exactly one whole record"
        )
    return Record(offset, end, headers, body[: int(length)])
