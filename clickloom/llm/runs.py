"""Variable-length sequences stored in flat arrays, such as the words or token ids of many texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive sequences to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array, dtype: np.dtype) -> Self:
        """Return a zero-copy view of a binary array as rows of ``dtype`` values."""
        packed = packed.cast(pa.large_binary())
        _, offset_buffer, data = packed.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[packed.offset :][
            : len(packed) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        sums = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values with a boolean mask, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def ending_with(self, terminator: np.ndarray | int) -> Self:
        """Return a copy with a terminator appended to each row."""
        values = np.insert(self.values, self.offsets[1:], terminator)
        return type(self)(values, self.offsets + np.arange(len(self.offsets)))

    def pack(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lists(
        self, elements: pa.Array | None = None, null: pa.Array | None = None
    ) -> pa.Array:
        """Convert to an Arrow list array, using ``elements`` in place of the values if given."""
        elements = pa.array(self.values) if elements is None else elements
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), elements, mask=null
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` holds one row of indices into ``distinct`` per text."""

    codes: RaggedArray
    distinct: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Dictionary-encode lists of words, dropping empty strings from each list."""
        encoded = lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        codes = RaggedArray(encoded.indices.to_numpy(), offsets)
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(codes.where(is_word[codes.values]), encoded.dictionary)

    def places_in(self, vocabulary: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each distinct word's index in a vocabulary of unique words, or -1 if missing.

        The lookup runs in reverse to avoid building a hash table for the larger vocabulary.
        """
        codes = pc.index_in(vocabulary, self.distinct.cast(vocabulary.type))
        vocab_indices = np.full(len(self.distinct), -1)
        vocab_indices[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
        return vocab_indices

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` over the words of each text, given one weight per distinct word."""
        return self.codes.totals(weights[self.codes.values])
