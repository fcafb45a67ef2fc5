"""Read and write token id files in the seekable Zstandard format, with one frame per document.

File layout:

1. the document frames, each compressed independently;
2. a skippable frame with an Arrow stream of document ids, whose metadata stores the token dtype;
3. the seek table: a skippable frame with the compressed size, uncompressed size and checksum of
   each preceding frame, and a footer with the frame count.

Any Zstandard tool decompresses the file to the raw token ids, since it ignores skippable frames.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from clickloom.errors import InputError
from clickloom.llm.runs import lengths_to_offsets

# Magic numbers and layouts defined by the Zstandard format and its seekable extension.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(InputError):
    """Raised when a token file is truncated or corrupted."""


class FrameWriter:
    """Writes documents to a stream. The file is only readable after :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, dtype: np.dtype, level: int):
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._stream = stream
        self._dtype = dtype
        self._compressor = zstandard.ZstdCompressor(
            level=level, write_content_size=False
        )
        self._entries = bytearray()

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        uncompressed = tokens.astype(self._dtype, copy=False).tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(tokens)

    def finish(self) -> None:
        schema = pa.schema(
            {"doc_id": pa.int64()}, metadata={"token_type": self._dtype.str}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, schema) as writer:
            writer.write_batch(pa.record_batch([self.doc_ids], schema=schema))
        self._add_frame(
            _pack_skippable_frame(_SKIPPABLE_MAGIC, sink.getvalue().to_pybytes()), b""
        )
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads a file's seek table and document ids to provide random access to its documents.

    ``doc_ids`` is in frame order, and ``starts`` holds each document's token offset.
    """

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        frame_sizes, self._plain_sizes, self._checksums = self._read_seek_table().T
        self._frame_offsets = lengths_to_offsets(frame_sizes).tolist()
        start, stop = self._frame_offsets[-2:]
        reader = pa.ipc.open_stream(
            file.read_at(stop - start, start)[_FRAME_HEADER.size :]
        )
        self.dtype = np.dtype(reader.schema.metadata[b"token_type"].decode())
        self.doc_ids = reader.read_next_batch()["doc_id"]
        self.starts = lengths_to_offsets(self._plain_sizes[:-1] // self.dtype.itemsize)

    def read(self, frame_indices: np.ndarray) -> list[bytes]:
        """Decompress and verify the frames at ascending indices, coalescing adjacent reads."""
        offsets, documents = self._frame_offsets, []
        for index_range in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        ):
            start = offsets[index_range[0]]
            buffer = memoryview(
                self._file.read_at(offsets[index_range[-1] + 1] - start, start)
            )
            for index in index_range.tolist():
                frame = buffer[offsets[index] - start : offsets[index + 1] - start]
                documents.append(self._decompress(index, frame))
        return documents

    def _decompress(self, index: int, frame: memoryview) -> bytes:
        try:
            uncompressed = zstandard.decompress(
                frame, max_output_size=int(self._plain_sizes[index])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {index} of {self._name} is damaged"
            ) from error
        if _checksum(uncompressed) != self._checksums[index]:
            raise CorruptFileError(f"frame {index} of {self._name} fails its checksum")
        return uncompressed

    def _read_seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        if end >= 0:
            n_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, end)
            )
            start = end - n_frames * _ENTRY.size
            if (flags, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC) and 0 <= start < end:
                table = np.frombuffer(
                    self._file.read_at(end - start, start), "<u4"
                ).reshape(-1, 3)
                if table[:, 0].sum() + _FRAME_HEADER.size == start:
                    return table
        raise CorruptFileError(f"{self._name} does not end in a valid seek table")


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
