"""Token file format: the zstandard seekable format, with one frame per document.

=================  ================================================================================
document frames    one document's token ids each, unsigned little-endian, compressed independently
directory frame    skippable; each document's id, id validity flag and bytes per token id
seek table         skippable; each frame's compressed size, uncompressed size and checksum
=================  ================================================================================

Any zstandard decoder can decompress the file to the concatenated token ids of all documents.
"""

import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from varve.llm.shared_files import CorruptFileError

# The seekable format's magic numbers and checksum flag, plus an unused skippable-frame magic number for the directory.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_DIRECTORY_MAGIC = 0x184D2A50

_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("id_bytes", "u1")])


class FrameWriter:
    """Writes documents to an open file; ``finish`` appends the directory and the seek table."""

    def __init__(self, output: BinaryIO, id_bytes: int, compression_level: int):
        self._output = output
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._frames: list[tuple[int, int, int]] = []
        self._directory: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document as a separate frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self._directory.append((doc_id or 0, doc_id is not None, self._id_bytes))

    def finish(self) -> None:
        """Append the directory and the seek table."""
        self._add_frame(
            _skippable(
                _DIRECTORY_MAGIC, np.array(self._directory, _DIRECTORY_ENTRY).tobytes()
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._output.write(
            _skippable(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._output.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Provides random access to documents using the directory and seek table at the end of a file.

    ``doc_ids`` and ``lengths`` list the documents in file order.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        num_frames, flags, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptFileError("the file doesn't end in a seek table")
        seek_table = self._tail(num_frames * _SEEK_ENTRY.itemsize + _FOOTER.size)
        self._frames = np.frombuffer(seek_table, _SEEK_ENTRY, num_frames)
        self._offsets = [
            0,
            *np.cumsum(self._frames["compressed"], dtype=np.int64).tolist(),
        ]
        if self._offsets[-1] + _FRAME_HEADER.size + len(seek_table) != source.size():
            raise CorruptFileError("the seek table doesn't match the size of the file")
        directory = np.frombuffer(
            self._frame(num_frames - 1), _DIRECTORY_ENTRY, offset=_FRAME_HEADER.size
        )
        self._id_bytes: Sequence[int] = directory["id_bytes"].tolist()
        self.doc_ids = pa.array(directory["doc_id"].copy(), mask=~directory["has_id"])
        self.lengths = (
            self._frames["plain"][:-1].astype(np.int64) // directory["id_bytes"]
        )

    def read(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``. Raises ``CorruptFileError`` if its frame is corrupt."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} can't be decompressed") from error
        if _checksum(uncompressed) != self._frames["checksum"][index]:
            raise CorruptFileError(f"frame {index} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes[index]}")

    def _frame(self, index: int) -> bytes:
        return self._source.read_at(
            self._offsets[index + 1] - self._offsets[index], self._offsets[index]
        )

    def _tail(self, size: int) -> bytes:
        if size > self._source.size():
            raise CorruptFileError("the file is cut short")
        return self._source.read_at(size, self._source.size() - size)


def _skippable(magic: int, payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(payload)) + payload


def _checksum(uncompressed: bytes) -> int:
    return xxhash.xxh64_intdigest(uncompressed) & 0xFFFFFFFF
