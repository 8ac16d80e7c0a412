"""Stream frames from a Zstandard file (RFC 8878) that stores its dictionary in a leading skippable frame."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard

DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_READ_AHEAD_BYTES = 4 << 20
_DECODE_ERRORS = (ValueError, zstandard.ZstdError)


class Frame(NamedTuple):
    """A frame of `length` bytes at `offset`, with its decoded `content` or a decoding `error`."""

    offset: int
    length: int
    content: bytes = b""
    error: str | None = None


class _ReadBuffer:
    """A read-ahead buffer that serves small reads from a large file by fetching a few megabytes at a time."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._bytes = b""

    def peek(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if offset < self._start or offset + count > self._start + len(self._bytes):
            self._start = offset
            self._bytes = self._file.read_at(
                min(max(count, _READ_AHEAD_BYTES), self.size - offset), offset
            )
        return self._bytes[offset - self._start : offset - self._start + count]

    def within(self, end: int) -> int:
        if end > self.size:
            raise ValueError("the file ends within a frame")
        return end

    def exactly(self, offset: int, count: int) -> bytes:
        return self.peek(offset, self.within(offset + count) - offset)

    def find(self, pattern: bytes, offset: int) -> int:
        """Return the offset of the next occurrence of `pattern`, or the file size if there is none."""
        while offset < self.size:
            match_idx = self.peek(offset, (1 << 16) + len(pattern)).find(pattern)
            if match_idx >= 0:
                return offset + match_idx
            offset += 1 << 16
        return self.size


def read_frames(
    file: pa.NativeFile, max_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Frame]:
    """Yield a file's data frames, optionally limited to those between two offsets from `find_split_points`.

    Undecodable data is yielded as an error frame extending to the next apparent frame header.
    """
    buffer, offset = _ReadBuffer(file), start
    stop = buffer.size if stop is None else stop
    try:
        decompressor = zstandard.ZstdDecompressor(_read_dictionary(buffer, max_bytes))
    except _DECODE_ERRORS as error:
        decompressor = zstandard.ZstdDecompressor()
        if start == 0:
            yield Frame(0, 0, error=f"unusable dictionary: {error}")
    while offset < stop:
        try:
            if not (end := _skippable_frame_end(buffer, offset)):
                content, end = _decode_frame(buffer, offset, decompressor, max_bytes)
                yield Frame(offset, end - offset, content)
        except _DECODE_ERRORS as error:
            end = min(buffer.find(zstandard.FRAME_HEADER, offset + 1), stop)
            yield Frame(offset, end - offset, error=str(error))
        offset = end


def find_split_points(file: pa.NativeFile, split_bytes: int) -> list[int]:
    """Return 0, frame offsets about `split_bytes` apart, and the file size. Scans headers without decompressing."""
    buffer = _ReadBuffer(file)
    split_points = [0]
    offset = 0
    while offset < buffer.size and split_points[-1] + split_bytes < buffer.size:
        if offset >= split_points[-1] + split_bytes:
            split_points.append(offset)
        try:
            offset = _skippable_frame_end(buffer, offset) or max(
                _iter_block_boundaries(buffer, offset)
            )
        except _DECODE_ERRORS:
            offset = buffer.find(zstandard.FRAME_HEADER, offset + 1)
    return [*split_points, buffer.size]


def _read_dictionary(
    buffer: _ReadBuffer, max_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    if buffer.peek(0, 4) != DICTIONARY_MAGIC.to_bytes(4, "little"):
        return None
    size = _skippable_frame_end(buffer, 0) - _SKIPPABLE_HEADER.size
    if size > max_bytes:
        raise ValueError(f"it has more than {max_bytes} bytes")
    content = buffer.exactly(_SKIPPABLE_HEADER.size, size)
    if content.startswith(zstandard.FRAME_HEADER):
        content, _ = _decode_frame(
            buffer, _SKIPPABLE_HEADER.size, zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdCompressionDict(content)


def _skippable_frame_end(buffer: _ReadBuffer, offset: int) -> int | None:
    """Return the end offset of the frame at `offset`, or None if it is not skippable."""
    magic, size = _SKIPPABLE_HEADER.unpack(
        buffer.exactly(offset, _SKIPPABLE_HEADER.size)
    )
    return (
        buffer.within(offset + _SKIPPABLE_HEADER.size + size)
        if magic in _SKIPPABLE_MAGICS
        else None
    )


def _iter_block_boundaries(buffer: _ReadBuffer, offset: int) -> Iterator[int]:
    """Yield the end offsets of the header and each block of the data frame at `offset`."""
    header = buffer.peek(offset, _MAX_FRAME_HEADER_BYTES)
    if not header.startswith(zstandard.FRAME_HEADER):
        raise ValueError("not a Zstandard frame")
    checksum_size = 4 * zstandard.get_frame_parameters(header).has_checksum
    is_last = False
    offset += zstandard.frame_header_size(header)
    yield offset
    while not is_last:
        block_header = int.from_bytes(buffer.exactly(offset, 3), "little")
        is_last = bool(block_header & 1)
        offset += (
            3
            + (1 if block_header >> 1 & 3 == _RLE_BLOCK_TYPE else block_header >> 3)
            + checksum_size * is_last
        )
        yield buffer.within(offset)


def _decode_frame(
    buffer: _ReadBuffer,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Return a frame's decompressed content and end offset.

    Decompresses one block at a time to bound memory use, since a block expands to at most 128 KB.
    """
    stream = decompressor.decompressobj()
    content = bytearray()
    for end in _iter_block_boundaries(buffer, offset):
        content += stream.decompress(buffer.exactly(offset, end - offset))
        offset = end
        if len(content) > max_bytes:
            raise ValueError(f"the record has more than {max_bytes} bytes")
    return bytes(content), offset
