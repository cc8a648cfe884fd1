"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially, skipping the seek table.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame that holds the seek table, and for the table's footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_HAS_CHECKSUMS = 0x80


class FrameWriter:
    """Writes whole records to a stream, flushing a frame once the buffer reaches `frame_bytes`."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending, self._table = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._table), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._table.append(struct.pack(_PAIR, len(frame), len(self._pending)))
        self._pending.clear()

    def finish(self) -> None:
        """Flush the last frame and append the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._table) + struct.pack(
            _FOOTER, len(self._table), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, table_end).ljust(_FOOTER_BYTES)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(
                "The bundle does not end with a seek table; it may be cut off."
            )
        n_fields = 3 if descriptor & _HAS_CHECKSUMS else 2
        n_bytes = 4 * n_fields * n_frames
        sizes = np.frombuffer(file.read_at(n_bytes, table_end - n_bytes), "<u4")[
            ::n_fields
        ]
        self._bounds = [0, *sizes.cumsum(dtype=np.int64).tolist()]

    def frame(self, index: int) -> bytes:
        """Return the decompressed contents of one frame, verifying its checksum."""
        start, end = self._bounds[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
