"""Order MinHash signatures (Marcais et al., 2019) and exact verification for shingle sequences.

The *similarity* of two sequences is the fraction of matching columns in their optimal alignment by
insertions and deletions: with m shingles matched in order, m / (|a| + |b| - m). It equals the
Jaccard index of the shingles when their order agrees, and decreases when passages are reordered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from scorewright.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)

STRIP_ROWS = 1024
# Shingles shared by at most this many sequences are counted pairwise, the rest by matrix product.
RARE_SHINGLE_FREQUENCY = 8
COLUMNS_PER_BATCH = 1024

_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_tables: int, n_minima: int
) -> np.ndarray:
    """Compute one signature per non-empty sequence and hash table.

    A signature hashes the ``n_minima`` lowest-ranked shingles in sequence order. Two sequences with
    similarity s collide in a table with a probability of about s ** n_minima or more.
    """
    hashes = hash_with_occurrence(shingles, offsets)
    ranks = hashes << np.uint64(32)
    positions = np.arange(len(shingles), dtype=np.uint64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    seeds = mix64(np.arange(1, n_tables + 1, dtype=np.uint64)) | np.uint64(1)
    result = np.tile(seeds, (len(starts), 1))
    for table, seed in enumerate(seeds):
        # Pack the position into the low 32 bits, so one minimum gives both shingle and position.
        sort_keys = ranks * seed
        sort_keys |= positions
        min_positions = []
        for _ in range(n_minima):
            min_positions.append(
                np.minimum.reduceat(sort_keys, starts) & ~_HIGH_32_MASK
            )
            sort_keys[min_positions[-1]] |= _HIGH_32_MASK
        for position in np.sort(min_positions, axis=0):
            result[:, table] = mix64(result[:, table] ^ hashes[position])
    return result.view(np.int64)


def hash_with_occurrence(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number in its sequence, so repeats hash differently."""
    shingles = shingles.astype(np.uint64)
    sort_keys = shingles + parent_indices(offsets).view(np.uint64) * GOLDEN_RATIO
    order = np.argsort(sort_keys, kind="stable")
    counts = np.diff(run_offsets(sort_keys[order]))
    shingles[order] += (
        concat_ranges(np.zeros_like(counts), counts).view(np.uint64) * GOLDEN_RATIO
    )
    return mix64(shingles)


def spanning_links(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar sequences that form a spanning forest of the similarity graph.

    Each sequence is the first element of at most one pair.
    """
    sequences = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    max_matches = (
        _count_shared_shingles(shingles, offsets)
        if len(sizes) > 2
        else np.minimum.outer(sizes, sizes)
    )
    unvisited = np.ones(len(sizes), bool)
    for start in range(len(sizes)):
        frontier = [start] if unvisited[start] else []
        unvisited[start] = False
        while frontier:
            current = frontier.pop()
            is_candidate = unvisited & (
                max_matches[current] >= _min_matches(sizes[current] + sizes, threshold)
            )
            for candidate in np.flatnonzero(is_candidate).tolist():
                if is_similar(sequences[current], sequences[candidate], threshold):
                    unvisited[candidate] = False
                    frontier.append(candidate)
                    yield candidate, current


def is_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity of two non-empty sequences is at least ``threshold``."""
    min_matches = math.ceil(_min_matches(len(a) + len(b), threshold))
    a, b = a[_isin_sorted(a, b)], b[_isin_sorted(b, a)]
    if min(len(a), len(b)) < min_matches:
        return False
    return (
        np.array_equal(a, b)
        or _banded_matches(a.tolist(), b.tolist(), min_matches) >= min_matches
    )


def _min_matches(total_size: np.ndarray | int, threshold: float) -> np.ndarray | float:
    return total_size * threshold / (1 + threshold) - 1e-7


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return (
        lookup_values.take(np.searchsorted(lookup_values, values), mode="clip")
        == values
    )


def _banded_matches(a: list[int], b: list[int], min_matches: int) -> int:
    """Return the longest common subsequence length, or a lower bound if under ``min_matches``.

    An alignment that reaches ``min_matches`` skips few items, which bounds the band width. Each row
    of the dynamic programming table is stored as a bit vector in one integer, with a zero wherever
    the match count increases (Hyyro, 2004).
    """
    row = (1 << len(b)) - 1
    for strip_start in range(0, len(a), STRIP_ROWS):
        strip = a[strip_start : strip_start + STRIP_ROWS]
        low = max(0, strip_start - (len(a) - min_matches))
        high = min(len(b), strip_start + len(strip) + len(b) - min_matches)
        match_masks = dict.fromkeys(strip, 0)
        for column, item in enumerate(b[low:high]):
            if item in match_masks:
                match_masks[item] |= 1 << column
        band_mask = (1 << (high - low)) - 1
        band = (row >> low) & band_mask
        for item in strip:
            match_bits = band & match_masks[item]
            band = ((band + match_bits) | (band - match_bits)) & band_mask
        row = row & ~(band_mask << low) | band << low
    return len(b) - row.bit_count()


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count shared shingles per sequence pair in any order, an upper bound on alignment matches."""
    n = len(offsets) - 1
    hashes = hash_with_occurrence(shingles, offsets)
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    sequence_idx = parent_indices(offsets)[order]
    shingle_idx = parent_indices(group_offsets)
    frequencies = np.diff(group_offsets)[shingle_idx]
    shared_counts = np.zeros((n, n), np.int32)

    rare_idx = np.flatnonzero(
        (frequencies > 1) & (frequencies <= RARE_SHINGLE_FREQUENCY)
    )
    for step in range(1, min(n, RARE_SHINGLE_FREQUENCY)):
        rare_idx = rare_idx[rare_idx + step < group_offsets[shingle_idx[rare_idx] + 1]]
        np.add.at(
            shared_counts.ravel(),
            sequence_idx[rare_idx] * n + sequence_idx[rare_idx + step],
            np.int32(1),
        )
    shared_counts = shared_counts + shared_counts.T

    is_common = frequencies > RARE_SHINGLE_FREQUENCY
    sequence_idx = sequence_idx[is_common]
    group_offsets = run_offsets(shingle_idx[is_common])
    for start in range(0, len(group_offsets) - 1, COLUMNS_PER_BATCH):
        batch_offsets = group_offsets[start : start + COLUMNS_PER_BATCH + 1]
        incidence = np.zeros((n, len(batch_offsets) - 1), np.float32)
        incidence[
            sequence_idx[batch_offsets[0] : batch_offsets[-1]],
            parent_indices(batch_offsets),
        ] = 1
        np.add(
            shared_counts, incidence @ incidence.T, out=shared_counts, casting="unsafe"
        )
    return shared_counts
