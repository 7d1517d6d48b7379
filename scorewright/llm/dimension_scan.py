"""Top-k search over inverted lists of vectors, pruning early to minimise the dimensions read.

After a random rotation, the first d of D coordinates account for about d / D of any squared
distance. A candidate whose partial distance is far above that fraction of the distance threshold
can therefore be pruned, with a small, known error probability (ADSampling; Gao and Long, 2023).

For inner products, x scores at least s for query q if the squared distance between their unit
vectors is at most 2 - 2 s / (|q| |x|).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from scorewright.llm.arrays import concat_ranges, run_offsets

BLOCK_COLUMNS = 32
# Pruning margin in standard deviations: a true neighbour fails a test about 0.1% of the time.
SIGNIFICANCE = 3.0
# Allows for float32 rounding error, so that ties reach the exact comparison.
ROUNDING_TOLERANCE = 1e-5
PAIRS_PER_BATCH = 2**16
VALUES_PER_BATCH = 2**18


class VectorBatch(NamedTuple):
    """Original vectors, with their norms and their rotated unit vectors in column blocks."""

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]


def column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the columns into contiguous float32 blocks."""
    split_indices = range(BLOCK_COLUMNS, rotated.shape[1], BLOCK_COLUMNS)
    return [
        np.ascontiguousarray(block, np.float32)
        for block in np.hsplit(rotated, split_indices)
    ]


def scan_lists(
    queries: VectorBatch,
    corpus: VectorBatch,
    probes: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` candidates per query as query indices, candidate ids and scores.

    Each probe pairs the indices of the queries that search a list with those of the list's vectors.
    """
    top_k = TopKScores(len(queries.ids), k)
    bounds = _distance_ratio_bounds([block.shape[1] for block in corpus.blocks])
    for query_indices, corpus_indices in probes:
        batch_size = max(1, PAIRS_PER_BATCH // len(query_indices))
        for start in range(0, len(corpus_indices), batch_size):
            batch = corpus_indices[start : start + batch_size]
            query, candidate = _prune_candidates(
                queries, query_indices, corpus, batch, top_k.to_beat, bounds
            )
            not_self = queries.ids[query] != corpus.ids[candidate]
            query = query[not_self]
            candidate = candidate[not_self]
            top_k.add(
                query,
                corpus.ids[candidate],
                _inner_products(queries, query, corpus, candidate),
            )
    return top_k.result()


class TopKScores:
    """Accumulator for the top ``k`` scores per query. Ties are broken by the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.to_beat = np.full(n_queries, -np.inf)
        self._k = k
        self._offers = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._n_unsorted = 0

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer candidates, updating ``to_beat`` only when there are enough to justify a sort."""
        self._offers.append((query, ids, scores))
        self._n_unsorted += len(query)
        if self._n_unsorted >= len(self.to_beat) * self._k:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and scores, sorted by descending score within each query."""
        query, ids, scores = map(np.concatenate, zip(*self._offers))
        order = np.lexsort((ids, -scores, query))
        runs = run_offsets(query[order])
        kth = order[runs[:-1][np.diff(runs) >= self._k] + self._k - 1]
        self.to_beat[query[kth]] = scores[kth]
        top_k = order[concat_ranges(runs[:-1], np.minimum(np.diff(runs), self._k))]
        self._offers, self._n_unsorted = [(query[top_k], ids[top_k], scores[top_k])], 0
        return self._offers[0]


def _distance_ratio_bounds(block_widths: list[int]) -> np.ndarray:
    """Return an upper confidence bound on the fraction of squared distance seen after each block."""
    dims_read = np.cumsum(block_widths)
    fraction = dims_read / dims_read[-1]
    stddev = np.sqrt(2 * fraction * (1 - fraction) / (dims_read[-1] + 2))
    return np.minimum(fraction + SIGNIFICANCE * stddev, 1).astype(np.float32)


def _prune_candidates(
    queries: VectorBatch,
    query_indices: np.ndarray,
    corpus: VectorBatch,
    corpus_indices: np.ndarray,
    score_thresholds: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass every pruning test. Only the first block is read for all pairs."""
    cosine = (score_thresholds[query_indices] / queries.norms[query_indices])[
        :, None
    ] / corpus.norms[corpus_indices]
    radius = (2 + ROUNDING_TOLERANCE - 2 * np.clip(cosine, -2 / bounds[0], 2)).astype(
        np.float32
    )
    left = queries.blocks[0][query_indices]
    right = corpus.blocks[0][corpus_indices]
    partial_dist = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    active = partial_dist <= radius * bounds[0]
    rows, columns = np.nonzero(active)
    query, candidate = query_indices[rows], corpus_indices[columns]
    partial_dist, radius = partial_dist[active], radius[active]

    for left, right, bound in zip(queries.blocks[1:], corpus.blocks[1:], bounds[1:]):
        difference = left.take(query, axis=0)
        difference -= right.take(candidate, axis=0)
        partial_dist += np.einsum("ij,ij->i", difference, difference)
        active = np.flatnonzero(partial_dist <= radius * bound)
        query, candidate, partial_dist, radius = (
            a[active] for a in (query, candidate, partial_dist, radius)
        )
    return query, candidate


def _inner_products(
    queries: VectorBatch, query: np.ndarray, corpus: VectorBatch, candidate: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using a fixed summation order so that equal vectors tie."""
    scores = np.empty(len(query))
    batch_size = max(1, VALUES_PER_BATCH // corpus.exact.shape[1])
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            queries.exact[query[batch]] * corpus.exact[candidate[batch]]
        ).sum(axis=1)
    return scores
