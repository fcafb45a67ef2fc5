"""SentencePiece tokenization using an Aho-Corasick automaton and Viterbi search.

In a single pass, the automaton's output links report every piece that ends at each position, and
each match relaxes the best score at that position. This is sufficient for a unigram vocabulary. BPE
scores only rank merges, so for BPE a piece may follow another only if encoding their concatenation
yields exactly those two pieces. Exactly one path consists of such pairs, and it equals the BPE
encoding of the whole text.
"""

import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickloom.errors import InputError
from clickloom.llm.runs import RaggedArray, Words, to_list
from clickloom.llm.subwords import CachedWordEncoder, token_id_dtype

# SentencePiece's whitespace marker.
SPACE = "▁"

_PieceType = ModelProto.SentencePiece
_PAIR_CACHE_SIZE = 1 << 17


class PieceModel:
    """A broadcastable unigram or BPE SentencePiece model.

    The ``sentencepiece`` library is only used to parse the model file and normalize text.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        model = ModelProto.FromString(self._content)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise InputError(f"{path} is neither a unigram nor a BPE model")
        if trainer.treat_whitespace_as_suffix:
            raise InputError(f"{path} puts spaces after words, which is not supported")
        self._merges = trainer.model_type == TrainerSpec.BPE
        self._adds_space = normalizer.add_dummy_prefix
        self._dtype = token_id_dtype(len(model.pieces))

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                entry.piece: piece_id
                for piece_id, entry in enumerate(model.pieces)
                if entry.type == piece_type
            }

        self._ids = get_piece_ids(_PieceType.NORMAL)
        self._user_ids = get_piece_ids(_PieceType.USER_DEFINED)
        self._scores = {
            piece: model.pieces[piece_id].score for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            piece_id for _, piece_id in sorted(get_piece_ids(_PieceType.BYTE).items())
        ]
        (self._unknown_id,) = get_piece_ids(_PieceType.UNKNOWN).values()
        self._surfaces = pa.array(
            [_surface_form(entry, trainer.unk_surface) for entry in model.pieces],
            pa.large_binary(),
        )
        self._alphabet = frozenset(piece for piece in self._ids if len(piece) == 1)
        pieces = self._ids | self._user_ids
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as piece ids, treating nulls as empty strings."""
        normalized = map(self._processor.normalize, to_list(texts.fill_null("")))
        return self._memo.encode(
            self._segments(pa.array(normalized, pa.large_string()))
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each id sequence to text. Out-of-vocabulary ids decode as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        surfaces = self._surfaces.take(np.where(in_vocab, ids.values, self._unknown_id))
        surface_bytes = RaggedArray.unpack(surfaces, np.uint8)
        texts = to_list(
            RaggedArray(surface_bytes.values, surface_bytes.offsets[ids.offsets]).pack()
        )
        prefix = " " if self._adds_space else ""
        decoded = [text.decode(errors="replace").removeprefix(prefix) for text in texts]
        return pa.array(decoded, pa.string())

    def _segments(self, normalized: pa.Array) -> Words:
        """Split texts before each run of spaces, unless the vocabulary has multi-word pieces."""
        text_bytes = RaggedArray.unpack(normalized, np.uint8)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        if not self._spans_words:
            lead_byte, *continuation_bytes = SPACE.encode()
            space_offsets = np.flatnonzero(text_bytes.values == lead_byte)
            for shift, byte in enumerate(continuation_bytes, start=1):
                space_offsets = space_offsets[
                    text_bytes.values[space_offsets + shift] == byte
                ]
            is_boundary[space_offsets] = True
            is_boundary[space_offsets + len(SPACE.encode())] = False
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(
            RaggedArray(text_bytes.values, boundaries).pack()
        )
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        )
        return Words(codes, encoded.dictionary.cast(pa.large_string()))

    def _encode_segments(self, segments: list[str]) -> Iterable[bytes]:
        for segment in segments:
            is_plain = not self._user_ids and self._alphabet.issuperset(segment)
            ids = self._best_path(segment) if is_plain else self._encode_mixed(segment)
            yield array(self._dtype.char, ids).tobytes()

    def _encode_mixed(self, segment: str) -> list[int]:
        """Encode a segment that may contain user-defined pieces or out-of-vocabulary characters."""
        ids = []
        for index, part in enumerate(self._exceptions.split(segment)):
            if index % 2 == 0:
                ids += self._best_path(part)
            elif part in self._user_ids:
                ids.append(self._user_ids[part])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in part.encode()]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def _best_path(self, text: str) -> list[int]:
        best_score = [0.0] + [-inf] * len(text)
        last_piece = [""] * (len(text) + 1)
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(text):
            stop = end + 1
            path_score = best_score[stop - length] + score
            if path_score > best_score[stop] and may_follow(
                last_piece[stop - length], piece
            ):
                best_score[stop], last_piece[stop] = path_score, piece
        ids, stop = [], len(text)
        while stop:
            ids.append(self._ids[last_piece[stop]])
            stop -= len(last_piece[stop])
        return ids[::-1]

    def _merges_back(self, left: str, right: str) -> bool:
        """Return whether BPE yields these pieces, merging by best score with leftmost tie-break."""
        symbols, n_left = list(left + right), len(left)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            index = scores.index(max(scores))
            if scores[index] == -inf:
                break
            if index == n_left - 1:
                return False
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            n_left -= index < n_left
        return symbols[n_left:] == [right]

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        if self._merges:
            return lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)
        return lambda left, right: True

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (piece, len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _exceptions(self) -> re.Pattern:
        user_pieces = map(re.escape, sorted(self._user_ids, key=len, reverse=True))
        unknown_pattern = f"[^{re.escape(''.join(self._alphabet))}]"
        return re.compile(f"({'|'.join([*user_pieces, unknown_pattern])})")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._encode_segments, self._dtype)


def _surface_form(entry: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if entry.type == _PieceType.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    if entry.type == _PieceType.CONTROL:
        return b""
    return (
        unk_surface
        if entry.type == _PieceType.UNKNOWN
        else entry.piece.replace(SPACE, " ")
    ).encode()
