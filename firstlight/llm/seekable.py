"""Read and write files of independent frames in the Zstandard seekable format.

    frame 0 | frame 1 | ... | key frame | seek table

The seek table lists each frame's compressed size, decompressed size and checksum. The key frame
stores a 64-bit key for each data frame. Both are skippable frames, so `zstd -d` outputs only the data.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# The format's magic numbers and layout.
SEEK_TABLE_MAGIC = 0x184D2A5E
KEY_FRAME_MAGIC = 0x184D2A50
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails an integrity check."""


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Streams frames to `sink`, buffering 20 bytes of metadata per frame until `finish` writes it."""

    def __init__(self, sink: BinaryIO, level: int):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.keys = array("q")

    def add(self, key: int, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)
        self.keys.append(key)

    def finish(self) -> None:
        self._write(
            _pack_skippable_frame(
                KEY_FRAME_MAGIC, np.asarray(self.keys, "<i8").tobytes()
            ),
            b"",
        )
        footer = struct.pack(
            FOOTER_FORMAT, len(self.keys) + 1, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._sink.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            ENTRY_FORMAT, len(frame), len(content), checksum(content)
        )


class FrameReader:
    """Loads the seek table and keys from the end of `source`, then reads frames on demand."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.seek(0, 2) - struct.calcsize(FOOTER_FORMAT)
        footer = self._read(table_end, table_end + struct.calcsize(FOOTER_FORMAT))
        n_frames, flags, magic = struct.unpack(FOOTER_FORMAT, footer)
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError("the file does not end with a seek table")
        table_start = table_end - n_frames * struct.calcsize(ENTRY_FORMAT)
        entries = np.frombuffer(self._read(table_start, table_end), "<u4").reshape(
            -1, 3
        )
        compressed_sizes, content_sizes, self._checksums = entries.astype(np.int64).T
        self._file_offsets = np.concatenate([[0], np.cumsum(compressed_sizes)])
        if (
            not n_frames
            or self._file_offsets[-1] + struct.calcsize(FRAME_HEADER_FORMAT)
            != table_start
        ):
            raise CorruptFileError("the seek table does not match the file")
        self.content_offsets = np.cumsum(content_sizes) - content_sizes
        key_frame = self._read(*self._file_offsets[-2:])
        self.keys = np.frombuffer(
            key_frame, "<i8", offset=struct.calcsize(FRAME_HEADER_FORMAT)
        )

    def content(self, frame_index: int) -> bytes:
        compressed = self._read(*self._file_offsets[frame_index : frame_index + 2])
        try:
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} does not decompress"
            ) from error
        if checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is cut off")
        self._source.seek(start)
        return self._source.read(stop - start)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(FRAME_HEADER_FORMAT, magic, len(payload)) + payload
