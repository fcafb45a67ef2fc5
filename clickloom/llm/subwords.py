"""Subword tokenization with pretrained vocabulary files.

Most words in a corpus are repeats, so when a tokenizer encodes each word independently, a task
caches the token ids and only encodes cache misses.
"""

import json
import os
from collections.abc import Callable, Iterable
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.errors import InputError
from clickloom.llm.runs import RaggedArray, Words, lengths_to_offsets, to_list

# Cache size per Python worker, enough for about a million words.
MEMO_BYTES = 24 << 20

_WORDS_PER_CALL = 512

# Synthetic text covering the contexts in which whitespace could affect tokenization.
_PROBE_TEXT = " It's  a\ttest ,\n\nof 1 23 ΟΔΟΣ e \u0301x new york . . . 's\r\n漢 字 "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_id_dtype(vocab_size: int) -> np.dtype:
    """Return little-endian uint16 if every token id fits in it, otherwise uint32."""
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


class CachedWordEncoder:
    """Encodes texts word by word, caching the packed token ids that ``encode_words`` returns."""

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], dtype: np.dtype
    ):
        self._encode_words = encode_words
        self._dtype = dtype
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)

    def encode(self, words: Words) -> RaggedArray:
        cache_indices = words.places_in(self._words)
        new_words = words.distinct.filter(cache_indices < 0).cast(pa.string())
        new_ids = pa.array(self._encode_words(to_list(new_words)), pa.binary())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1

        ids_by_word = RaggedArray.unpack(
            self._ids.take(cache_indices).take(words.codes.values), self._dtype
        )
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[words.codes.offsets])

    def _forget(self) -> None:
        """Evict the entries with the fewest uses per byte, and decay the remaining use counts."""
        sizes = sum(
            pc.binary_length(array).to_numpy() + 4 for array in (self._words, self._ids)
        )
        ranked = np.argsort(-self._uses / sizes.astype(np.float32))
        retained = ranked[np.cumsum(sizes[ranked]) <= MEMO_BYTES * 3 // 4]
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained] / 2


class SubwordEncoder:
    """A broadcastable wrapper around a tokenizer from the ``tokenizers`` library.

    Output matches ``encode(text, add_special_tokens=False)``, without truncation or padding. The
    file is read once, in the constructor, so executors don't need access to it.
    """

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        tokenizer = Tokenizer.from_str(self._definition)
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.dtype = token_id_dtype(self.n_ids)
        self.word_by_word = _ignores_whitespace(tokenizer)

    def encode(self, texts: pa.Array, words: Words | None = None) -> RaggedArray:
        """Return each text's token ids, treating null as empty. Pass ``words`` if already split."""
        if self.word_by_word:
            return self._memo.encode(words or Words.split(texts))
        ids_by_text = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
            )
            for text in to_list(texts.fill_null(""))
        ]
        return RaggedArray(
            np.concatenate(ids_by_text),
            lengths_to_offsets([len(ids) for ids in ids_by_text]),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._encode_words, self.dtype)

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            word_bounds = (
                lengths_to_offsets(np.fromiter(map(len, batch), np.int64) + 1) - 1
            )
            ids_by_word = RaggedArray(
                np.array(encoding.ids, self.dtype),
                np.searchsorted(token_starts, word_bounds),
            )
            yield from to_list(ids_by_word.pack())


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only separates words, without adding or changing any tokens."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    per_word_ids = [token for word in _PROBE_TEXT.split() for token in encode(word)]
    splits_on_whitespace = all(
        encode(f"a{space}b") == encode("a") + encode("b") for space in " \t\n\v\f\r"
    )
    return splits_on_whitespace and encode(_PROBE_TEXT) == per_word_ids
