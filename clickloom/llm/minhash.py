"""MinHash signatures of word shingles, and a sequential Bayesian test to prune candidate pairs."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.errors import InputError
from clickloom.llm.runs import RaggedArray, Words, to_list
from clickloom.llm.tasks import Columns

HASHES_PER_BATCH = 32

_MAX_HASHES = 4096
_SHINGLES_PER_CHUNK = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Each document is ASCII-lowercased and represented as a set of ``shingle_words``-word shingles. A
    shorter document becomes a single shingle. Two documents are near-duplicates if their Jaccard
    similarity is at least ``min_percent`` percent. LSH banding and Bayesian pruning each have a
    false negative rate of at most ``miss_probability`` at the threshold, and far lower above it.

    Increasing ``band_rows`` reduces false positives but requires more bands and longer signatures.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-5
    band_rows: int = 6

    def __post_init__(self):
        in_range = 0 < self.min_percent < 100 and 0 < self.miss_probability < 1
        if not in_range or min(self.shingle_words, self.band_rows) < 1:
            raise InputError(f"a setting is out of range in {self}")
        if self.n_hashes > _MAX_HASHES:
            raise InputError("so low a similarity needs fewer rows per band")

    @property
    def n_bands(self) -> int:
        band_match_prob = (self.min_percent / 100) ** self.band_rows
        return ceil(log(self.miss_probability) / log1p(-band_match_prob))

    @property
    def n_hashes(self) -> int:
        return HASHES_PER_BATCH * ceil(self.n_bands * self.band_rows / HASHES_PER_BATCH)

    @cached_property
    def min_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        With a uniform prior on the hash match probability p, m matches out of n give the posterior
        Beta(m + 1, n - m + 1). Its mass above the threshold's p equals the probability of at most m
        successes in n + 1 trials. A pair is pruned once that mass falls below the batch's share of
        the miss probability. The factor 1 - p makes the bound hold for any prior.
        """
        threshold = self.min_percent / 100
        p = (
            threshold + (1 - threshold) / 256
        )  # One-byte MinHash values can collide by chance.
        sample_sizes = range(HASHES_PER_BATCH, self.n_hashes + 1, HASHES_PER_BATCH)
        alpha = self.miss_probability * (1 - p) / len(sample_sizes)
        return [
            int(np.searchsorted(np.cumsum(_binomial_pmf(n + 1, p)), alpha))
            for n in sample_sizes
        ]

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's ``n_shingles``, shingle set ``digest`` and MinHash ``signature``."""
        words = Words.split(pc.ascii_lower(texts))
        vocab = to_list(words.distinct.cast(pa.large_binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        hashes_by_text = RaggedArray(
            word_hashes[words.codes.values], words.codes.offsets
        )
        shingle_sets = list(map(self._hashed_set, hashes_by_text))
        return {
            "n_shingles": list(map(len, shingle_sets)),
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            "signature": list(map(self._signature, shingle_sets)),
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index pairs that pass the sequential test, and their hash match counts."""
        batches = signatures.reshape(len(signatures), -1, HASHES_PER_BATCH)
        n_matches = np.zeros(len(left), np.int64)
        for batch, threshold in enumerate(self.min_matches):
            is_equal = batches[left, batch] == batches[right, batch]
            n_matches += sum(np.bitwise_count(is_equal.view(np.uint64)).T)
            keep_mask = n_matches >= threshold
            left = left[keep_mask]
            right = right[keep_mask]
            n_matches = n_matches[keep_mask]
        return left, right, n_matches

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching band of each signature pair, assuming at least one matches."""
        is_equal = (left == right)[:, : self.n_bands * self.band_rows]
        return (
            is_equal.reshape(-1, self.n_bands, self.band_rows)
            .all(axis=2)
            .argmax(axis=1)
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact (unhashed) shingle set of a UTF-8 encoded text."""
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        shared = len(left & right)
        return shared > 0 and 100 * shared >= self.min_percent * (
            len(left) + len(right) - shared
        )

    def _hashed_set(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for shift in range(width):
            hashes += word_hashes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _signature(self, shingle_hashes: np.ndarray) -> bytes:
        keys = shingle_hashes.astype(np.uint32) | 1
        min_hashes = np.full(self.n_hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
            permuted = (
                keys[start : start + _SHINGLES_PER_CHUNK, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes * _HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.n_hashes)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )


def _binomial_pmf(n: int, p: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to n successes."""
    successes = np.arange(n + 1)
    log_factorials = np.array([lgamma(k + 1) for k in successes])
    log_coefficients = log_factorials[-1] - log_factorials - log_factorials[::-1]
    return np.exp(log_coefficients + successes * log(p) + (n - successes) * log1p(-p))
