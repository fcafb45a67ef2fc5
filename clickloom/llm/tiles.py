"""Compare candidate pairs within a tile: a bounded subset of the pairs in an LSH bucket.

A tile is either a self-join of one block of documents or a cross join of two blocks. Its rows
arrive sorted by ``side``. Pairs are only materialized inside a task, thousands at a time, and the
task emits at most one output row per input row.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clickloom.llm.minhash import SimilarityConfig
from clickloom.llm.runs import RaggedArray, concat_ranges
from clickloom.llm.tasks import Columns, bounded_slices, rebatch_by_key

# Values of ``side``: WITHIN for a single-block tile, LEFT and RIGHT for a two-block tile.
WITHIN, LEFT, RIGHT = 0, 1, 2

# Value of ``band`` for a tile whose pairs are compared regardless of which bands they share.
ANY_BAND = -1

_PAIRS_PER_BATCH = 1 << 15


def screen(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the rows of pairs that pass the signature filter, whose text is needed to verify them."""
    for tiles in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right, _ in _iter_candidate_pairs(similarity, tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def verify(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Verify pairs on full shingle sets and yield label edges spanning each connected component."""
    for tiles in rebatch_by_key(batches, "tile"):
        _, starts, sizes = np.unique(
            tiles["tile"], return_index=True, return_counts=True
        )
        chunk_starts = [
            starts[chunk.start]
            for chunk in bounded_slices(sizes * sizes // 2, _PAIRS_PER_BATCH)
        ]
        edges = [
            edge
            for start, stop in pairwise([*chunk_starts, len(tiles)])
            for edge in _iter_spanning_edges(similarity, tiles[start:stop])
        ]
        yield dict(zip(["left", "right"], np.array(edges, np.int64).reshape(-1, 2).T))


def _iter_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices and matching hash counts of pairs that could merge two components.

    A pair that shares several bands is only emitted for the first, except in ``ANY_BAND`` tiles.
    """
    tile, side, band, label, n_shingles = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "band", "label", "n_shingles")
    )
    signatures = RaggedArray.unpack(tiles["signature"], np.uint8).values.reshape(
        len(tiles), -1
    )
    rows = np.arange(len(tiles))
    tile_stop = np.searchsorted(tile, tile, "right")
    next_right = np.minimum.accumulate(np.where(side == RIGHT, rows, len(rows))[::-1])[
        ::-1
    ]
    first_candidate = np.choose(
        side, [rows + 1, np.minimum(next_right, tile_stop), tile_stop]
    )
    n_candidates = tile_stop - first_candidate

    for chunk in bounded_slices(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], n_candidates[chunk])
        right = concat_ranges(first_candidate[chunk], n_candidates[chunk])
        min_size = np.minimum(n_shingles[left], n_shingles[right])
        max_size = np.maximum(n_shingles[left], n_shingles[right])
        is_eligible = (label[left] != label[right]) & (
            100 * min_size >= similarity.min_percent * max_size
        )
        left, right, n_matches = similarity.survivors(
            signatures, left[is_eligible], right[is_eligible]
        )
        first_band = similarity.first_shared_band(signatures[left], signatures[right])
        should_emit = (band[left] == ANY_BAND) | (band[left] == first_band)
        yield left[should_emit], right[should_emit], n_matches[should_emit]


def _iter_spanning_edges(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Return (label, root) edges by running union-find over the verified pairs.

    Pairs with the most matching hashes are verified first, and already connected pairs are skipped.
    """
    left, right, n_matches = map(
        np.concatenate, zip(*_iter_candidate_pairs(similarity, tiles))
    )
    tile = tiles["tile"].to_numpy()[left]
    labels = tiles["label"].to_numpy().tolist()
    get_shingles = cache(lambda row: similarity.shingles(tiles["text"][row].as_py()))
    parents = {label: label for label in labels}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    current_tile = None
    ranked_pairs = np.column_stack([tile, left, right])[np.lexsort([-n_matches, tile])]
    for pair_tile, a, b in ranked_pairs.tolist():
        if pair_tile != current_tile:
            current_tile = pair_tile
            get_shingles.cache_clear()
        min_root, max_root = sorted([find_root(labels[a]), find_root(labels[b])])
        if min_root != max_root and similarity.links(get_shingles(a), get_shingles(b)):
            parents[max_root] = min_root
    return ((label, find_root(label)) for label in parents if find_root(label) != label)
