"""The seekable Zstandard format: independent frames followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from millrace.llm.arrays import counts_to_offsets

# Magic numbers for the seek table's header and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_HEADER = struct.Struct("<II")  # magic number, payload size in bytes
_ENTRY = struct.Struct("<II")  # compressed frame size, uncompressed frame size
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic number


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes`` uncompressed bytes. A record never spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []
        self._pending = bytearray()

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
        self._pending.clear()


class FrameReader:
    """Reads individual frames from a file completed by ``FrameWriter.finish``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(file.size() - _FOOTER.size, 0)
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset).ljust(_FOOTER.size)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table")
        entries = np.frombuffer(
            file.read_at(
                n_frames * _ENTRY.size, footer_offset - n_frames * _ENTRY.size
            ),
            "<u4",
        )
        self._offsets = counts_to_offsets(entries[::2]).tolist()

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._offsets[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
