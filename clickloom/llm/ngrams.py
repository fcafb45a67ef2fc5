"""Sparse feature vectors of hashed character n-grams."""

import sys
import unicodedata
from functools import cache

import numpy as np

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
MAX_ORDER = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The Unicode planes that contain all combining marks used by modern scripts.
_MARK_SEARCH_RANGE = range(0x20000)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature indices of a text's n-grams and their counts.

    Letters are lowercased and keep their combining marks. Each run of other characters collapses
    to a single word boundary. A text with no letters has no n-grams.
    """
    if not any(map(str.isalpha, text or "")):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code_points = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), np.uint32)
    is_word_char = _character_classes().take(code_points)
    # Map non-word characters to a space, which sorts before all letters. np.where is slower here.
    characters = np.maximum(code_points * is_word_char, np.uint32(ord(" ")))
    characters = characters[
        np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
    ]

    hashes_by_order = [characters * _HASH_MULTIPLIER]
    for order in range(1, MAX_ORDER):
        hashes = hashes_by_order[-1][:-1] + characters[order:]
        hashes *= _HASH_MULTIPLIER
        hashes_by_order.append(hashes)
    features = np.concatenate(hashes_by_order)
    features >>= 32 - FEATURE_BITS
    features.sort()
    is_boundary = np.ones(len(features) + 1, bool)
    np.not_equal(features[1:], features[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return features.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]


def normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return L2-normalized TF-IDF weights, using square-root TF to dampen frequent n-grams."""
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


@cache
def _character_classes() -> np.ndarray:
    """Return a lookup table of whether each code point is a letter or a combining mark."""
    is_word_char = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    is_word_char[
        [n for n in _MARK_SEARCH_RANGE if unicodedata.category(chr(n)).startswith("M")]
    ] = True
    return is_word_char
