"""Encode and decode WARC 1.1 records, one per gzip member, and find record boundaries from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
# Record type assigned to a byte range that contains no readable record.
DAMAGED = "damaged"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
# Maximum size of a stored (uncompressed) deflate block. Longer data is interrupted by a block header.
_STORED_BLOCK_BYTES = 65_535
# A member with more than this many bytes outside the record's block is not a single record, so decompression stops.
_MAX_FRAME_BYTES = 16 << 20

_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive has no valid record at an offset where one must start."""


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block, or its body if it is an HTTP message. Decodes chunked transfers but not Content-Encoding."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        head, _, body = self.block.partition(_BLANK_LINE)
        return (
            _decode_chunked_body(body) if _CHUNKED_HEADER_PATTERN.search(head) else body
        )


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting headers set to None and percent-encoding line breaks in values."""
    fields = {name: value for name, value in headers.items() if value is not None} | {
        "Content-Length": len(block)
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([head, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records_in_range(
    file: BinaryIO, size: int, start: int, end: int, salvage: bool = False
) -> Iterator[Record]:
    """Yield the records whose gzip member starts in `[start, end)`. The last record may extend past `end`.

    Reading begins at the first candidate offset that starts a contiguous sequence of valid records. Offsets just before
    corrupt data fail that check, so the previous range keeps reading until one passes and no bytes are skipped. Corrupt
    data raises `CorruptArchiveError`, or with `salvage` yields an empty `DAMAGED` record up to the next readable one.
    """
    position = start and next(
        (
            pos
            for pos in _candidates(file, start, end)
            if _is_record_boundary(file, pos, size)
        ),
        size,
    )
    while position < min(end, size) or not _is_record_boundary(file, position, size):
        if (record := _read_record_at(file, position)) is None:
            if not salvage:
                raise CorruptArchiveError(f"no record at byte {position}")
            readable_offsets = (
                pos
                for pos in _candidates(file, position + 1, size)
                if _read_record_at(file, pos)
            )
            record = Record(
                position, next(readable_offsets, size), {"warc-type": DAMAGED}, b""
            )
        yield record
        position = record.end


def _candidates(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for window_start in range(start, end, _READ_BYTES):
        file.seek(window_start)
        window = file.read(min(_READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := window.find(GZIP_MAGIC, match_index + 1)) >= 0:
            yield window_start + match_index


def _is_record_boundary(file: BinaryIO, start: int, size: int) -> bool:
    """Return whether valid records are contiguous from `start` to EOF, or for longer than a stored deflate block.

    A crawled archive may be embedded verbatim in a member. Its records decode, but the sequence ends within one block.
    """
    position = start
    while position < size and position - start <= _STORED_BLOCK_BYTES:
        if (record := _read_record_at(file, position)) is None:
            return False
        position = record.end
    return True


def _read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Return the record at `offset`, or None unless a member with a valid checksum and exactly one record starts there."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    position = offset
    headers, block_span = None, slice(0, 0)
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        position += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not b"WARC/".startswith(content[:5]):
            return None
        if headers is None and (head_end := content.find(_BLANK_LINE)) >= 0:
            headers = _parse_headers(content[:head_end].decode(errors="replace"))
            block_start = head_end + len(_BLANK_LINE)
            if (
                "warc-type" not in headers
                or not headers.get("content-length", "").isdecimal()
            ):
                return None
            block_span = slice(
                block_start, block_start + int(headers["content-length"])
            )
        if len(content) > block_span.stop + _MAX_FRAME_BYTES:
            return None

    if (
        headers is None
        or len(content) < block_span.stop
        or content[block_span.stop :].strip()
    ):
        return None
    return Record(
        offset,
        position - len(decompressor.unused_data),
        headers,
        bytes(memoryview(content)[block_span]),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Other input is returned as is, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    return body


def _parse_headers(head: str) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining the values of repeated headers with commas."""
    headers: dict[str, str] = {}
    for line in head.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
