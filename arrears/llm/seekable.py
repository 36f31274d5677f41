"""Support for the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes and is stored in a skippable frame, so any Zstandard tool can
read the file as a regular stream.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts defined by the format.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the trailing seek table from each frame's (compressed, uncompressed) sizes."""
    entries = b"".join(_ENTRY.pack(*sizes) for sizes in frame_sizes)
    body = entries + _FOOTER.pack(len(frame_sizes), 0, SEEKABLE_MAGIC)
    return _HEADER.pack(SEEK_TABLE_MAGIC, len(body)) + body


class SeekableFile:
    """Reads individual frames from an open file, using one range read per frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        table = file.read_at(
            num_frames * _ENTRY.size, table_end - num_frames * _ENTRY.size
        )
        self._starts = [0, *accumulate(size for size, _ in _ENTRY.iter_unpack(table))]

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
