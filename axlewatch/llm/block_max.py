"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from axlewatch.llm.words import concat_ranges

_INITIAL_BLOCKS = 8
_ROUNDING_TOLERANCE = 1e-9


class Vector(NamedTuple):
    """A sparse vector: distinct term IDs and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index split into blocks of consecutive vectors, with each term's maximum weight per block.

    The maxima give an upper bound on any score in a block. Blocks are scanned in descending order of that bound,
    and those that cannot reach the current k-th score are pruned. Bounds are tightest when similar vectors are
    adjacent. Only non-empty (term, block) cells are stored.
    """

    def __init__(self, vectors: Sequence[Vector], n_terms: int, block_size: int = 128):
        self._block_size = block_size
        self._n_blocks = -(-len(vectors) // block_size)
        terms = np.concatenate(
            [np.empty(0, np.int64), *[vector.terms for vector in vectors]]
        )
        weights = np.concatenate([np.empty(0), *[vector.weights for vector in vectors]])
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        cells = terms * self._n_blocks + vector_ids // block_size
        order = np.argsort(cells, kind="stable")
        self._places = (vector_ids[order] % block_size).astype(np.int32)
        self._weights = weights[order]
        self._cells, offsets = np.unique(cells[order], return_index=True)
        self._starts, self._maxima = np.append(
            offsets, len(cells)
        ), np.maximum.reduceat(self._weights, offsets)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def search(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top ``k`` vectors that share a term with ``query``.

        Ties are broken by lowest position.
        """
        bounds = self._bounds(query)
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        positions = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch_positions, batch_scores = self._score(query, pending[:batch_size])
            positions = np.concatenate([positions, batch_positions])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((positions, -scores))[:k]
            positions = positions[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_k) == k:
                pending = pending[bounds[pending] + _ROUNDING_TOLERANCE >= scores[-1]]
        return positions, scores

    def _bounds(self, query: Vector) -> np.ndarray:
        lengths = self._first_cells[query.terms + 1] - self._first_cells[query.terms]
        cell_indices = concat_ranges(self._first_cells[query.terms], lengths)
        products = np.repeat(query.weights, lengths) * self._maxima[cell_indices]
        return np.bincount(self._cells[cell_indices] % self._n_blocks, products)

    def _score(
        self, query: Vector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (
            query.terms[:, None].astype(np.int64) * self._n_blocks + blocks
        ).ravel()
        starts = self._starts[np.searchsorted(self._cells, cells)]
        lengths = self._starts[np.searchsorted(self._cells, cells + 1)] - starts
        postings = concat_ranges(starts, lengths)
        term_indices, block_indices = np.divmod(
            np.repeat(np.arange(len(cells)), lengths), len(blocks)
        )
        products = query.weights[term_indices] * self._weights[postings]
        scores = np.bincount(
            block_indices * self._block_size + self._places[postings], products
        )
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // self._block_size] * self._block_size
            + hits % self._block_size,
            scores[hits],
        )
