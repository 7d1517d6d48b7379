"""Sliding windows over addressed byte strings, grouped by minimizer.

A *region* is a row holding the ``bytes`` of a text span and the ``address`` of its first byte. A
*run* is ``n`` windows that start at consecutive addresses. Identical windows have the same minimizer
(the q-gram with the smallest hash), and adjacent windows usually share it, so partitioning by
minimizer co-locates identical windows while shuffling only one row per run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.arrays import (
    GOLDEN_RATIO,
    blocks,
    flatten_bytes,
    coalesce_batches,
    mix64,
    concat_ranges,
    run_offsets,
    uint64_windows,
)

CHUNK_BYTES = 2**17
RUNS_PER_BATCH = 2**19


class MinimizerRuns(NamedTuple):
    """The runs in one chunk of bytes, with their start offsets in ``data`` and minimizer hashes."""

    data: np.ndarray
    start: np.ndarray
    address: np.ndarray
    n: np.ndarray
    key: np.ndarray


def iter_minimizer_runs(
    batches: Iterable[pa.RecordBatch], window_size: int, q: int
) -> Iterator[MinimizerRuns]:
    """Yield all ``window_size``-byte windows in the regions as runs sharing a minimizer position."""
    for data, offsets, addresses in _iter_chunks(batches, window_size - 1):
        hashes = _hash_qgrams(data, q)
        position_mask = np.uint64(2 ** len(data).bit_length() - 1)
        minimizers = hashes & ~position_mask
        minimizers |= np.arange(len(hashes), dtype=np.uint64)
        for shift in doubling_shifts(1, window_size - q + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        # Exclude windows that would cross a region boundary.
        ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        bounds = np.zeros(len(data) + 1, bool)
        bounds[run_offsets(minimizers)] = bounds[offsets] = bounds[ends] = True
        bounds = np.flatnonzero(bounds)
        first_run = np.searchsorted(bounds, offsets[:-1])
        n_runs = np.searchsorted(bounds, ends) - first_run
        run_idx = concat_ranges(first_run, n_runs)
        start = bounds[run_idx]
        address = start + np.repeat(addresses - offsets[:-1], n_runs)
        yield MinimizerRuns(
            data,
            start,
            address,
            bounds[run_idx + 1] - start,
            hashes[minimizers[start] & position_mask],
        )


def find_duplicate_candidates(regions: DataFrame, window_size: int) -> DataFrame:
    """Return runs (``address``, ``n``) covering every duplicated window of ``window_size`` bytes.

    A window can be a duplicate only if another run shares its minimizer, a q-gram of half the window
    size. Runs that match within their task are marked ``settled`` map-side; only one keeps its
    shuffle key and the rest are re-keyed by address. This limits skew even when a passage appears
    in every document.
    """

    def emit_keyed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_batches = (
            pa.record_batch({"key": runs.key, "address": runs.address, "n": runs.n})
            for runs in iter_minimizer_runs(
                batches, window_size, (window_size + 1) // 2
            )
        )
        for batch in coalesce_batches(run_batches, RUNS_PER_BATCH):
            key, address, n = (column.to_numpy().copy() for column in batch.columns)
            order = np.argsort(key, kind="stable")
            duplicate_idx = np.flatnonzero(key[order[1:]] == key[order[:-1]])
            has_local_match = np.zeros(len(key), bool)
            has_local_match[order[duplicate_idx]] = has_local_match[
                order[duplicate_idx + 1]
            ] = True
            key[order[duplicate_idx + 1]] = address[order[duplicate_idx + 1]]
            columns = [key.view(np.int64), address, n.astype(np.int32), has_local_match]
            yield pa.record_batch(columns, ["key", "address", "n", "settled"])

    # Row order decides which run keeps its key, so sort to make task retries deterministic.
    return (
        regions.sortWithinPartitions("address")
        .mapInArrow(emit_keyed_runs, "key long, address long, n int, settled boolean")
        .withColumn("n_runs", F.count("*").over(Window.partitionBy("key")))
        .filter("settled OR n_runs > 1")
        .select("address", "n")
    )


def doubling_shifts(span: int, target_span: int) -> Iterator[int]:
    """Yield the shifts that grow ``span`` to ``target_span``, at most doubling it per step."""
    while span < target_span:
        yield min(span, target_span - span)
        span *= 2


def pack_leading_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the ``min(length, 8)`` bytes starting at each offset into a uint64."""
    words = uint64_windows(data)
    return words if length >= 8 else words & np.uint64(256**length - 1)


def _hash_qgrams(data: np.ndarray, q: int) -> np.ndarray:
    hashes = mix64(pack_leading_bytes(data, q))
    for step, shift in enumerate(doubling_shifts(8, q)):
        combined = hashes[:-shift] * (GOLDEN_RATIO + np.uint64(2 * step))
        combined += hashes[shift:]
        hashes = combined
    return hashes


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bytes, offsets and addresses per chunk of regions, splitting long ones with overlap."""
    for batch in blocks(batches, "bytes", CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        addresses = batch["address"].to_numpy()
        if len(batch) > 1:
            yield data, offsets, addresses
            continue
        for start in range(0, len(data) - overlap, CHUNK_BYTES):
            chunk = data[start : start + CHUNK_BYTES + overlap]
            yield chunk, np.array([0, len(chunk)]), addresses + start
