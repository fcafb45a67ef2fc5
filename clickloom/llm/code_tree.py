"""Hierarchical softmax over a large vocabulary.

Token ids are the leaves of a Huffman tree. An id's probability is the product of the softmax
probabilities of the branches on its path, so frequent ids need only two or three small softmaxes.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from clickloom.llm.runs import lengths_to_offsets, concat_ranges

ARITY = 16

# Tokens at the same node are multiplied by its weights in blocks of this size.
_STACK_SIZE = 32


@dataclass(frozen=True)
class Level:
    """The tokens whose paths reach a given depth, grouped by node into fixed-size blocks.

    ``stacked`` holds the blocks of token indices, padded with -1. For each entry of ``tokens``,
    ``places`` is its flat position in ``stacked`` and ``branches`` is the branch it takes.
    ``nodes`` holds the node of each block.
    """

    tokens: np.ndarray
    places: np.ndarray
    branches: np.ndarray
    stacked: np.ndarray
    nodes: np.ndarray


@dataclass(frozen=True)
class CodeTree:
    """A Huffman tree over token ids.

    ``paths[depth, id]`` is ``node * ARITY + branch``, or -1 past the end of the path.
    ``log_shares[node, branch]`` is the log of the branch's fraction of its node's total count.
    """

    paths: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build the tree from positive per-id counts. Padding leaves get a negligible weight."""
        n_leaves = len(counts) + (1 - len(counts)) % (ARITY - 1)
        weights = [*counts.tolist(), *[counts.min() * 1e-9] * (n_leaves - len(counts))]
        heap = sorted(zip(weights, range(n_leaves)))
        parent_edges = np.full(n_leaves + (n_leaves - 1) // (ARITY - 1), -1)
        branch_probs = []
        while len(heap) > 1:
            child_weights, children = zip(*(heapq.heappop(heap) for _ in range(ARITY)))
            parent_edges[list(children)] = len(branch_probs) * ARITY + np.arange(ARITY)
            heapq.heappush(heap, (sum(child_weights), n_leaves + len(branch_probs)))
            branch_probs.append(np.divide(child_weights, sum(child_weights)))

        edges_to_root = [parent_edges[: len(counts)]]
        while (edges_to_root[-1] >= 0).any():
            next_edges = parent_edges[n_leaves + edges_to_root[-1] // ARITY]
            edges_to_root.append(np.where(edges_to_root[-1] >= 0, next_edges, -1))
        reversed_paths = np.array(edges_to_root, np.int32)
        leaf_distances = (
            (reversed_paths >= 0).sum(axis=0)
            - 1
            - np.arange(len(reversed_paths))[:, None]
        )
        paths = np.take_along_axis(
            reversed_paths, np.maximum(leaf_distances, -1), axis=0
        )
        return cls(paths, np.log(branch_probs).astype(np.float32))

    @property
    def n_ids(self) -> int:
        return self.paths.shape[1]

    def levels(self, ids: np.ndarray) -> Iterator[Level]:
        """Yield the block layout of the given tokens at each depth, starting from the root."""
        tokens = np.arange(len(ids))
        for level_edges in self.paths:
            edges = level_edges.take(ids.take(tokens))
            tokens = tokens[edges >= 0]
            edges = edges[edges >= 0]
            if not len(tokens):
                return
            token_nodes = (edges // ARITY).astype(
                np.min_scalar_type(len(self.log_shares))
            )
            order = np.argsort(token_nodes, kind="stable")
            tokens = tokens.take(order)
            edges = edges.take(order)
            node_counts = np.bincount(token_nodes)
            nodes = np.flatnonzero(node_counts)
            n_blocks = -(-node_counts[nodes] // _STACK_SIZE)
            block_offsets = lengths_to_offsets(n_blocks)
            positions = concat_ranges(
                block_offsets[:-1] * _STACK_SIZE, node_counts[nodes]
            )
            blocks = np.full(block_offsets[-1] * _STACK_SIZE, -1)
            blocks[positions] = tokens
            block_nodes = np.repeat(nodes, n_blocks)
            yield Level(
                tokens,
                positions,
                edges % ARITY,
                blocks.reshape(-1, _STACK_SIZE),
                block_nodes,
            )
