"""Rank the suffixes of a corpus by prefix doubling with discarding.

Suffixes are first sorted by a short prefix. Each iteration then sorts and re-ranks the pairs (rank
at p, rank at p + h), which doubles the compared length. A suffix with a unique rank can never tie
again, so it is discarded. Iteration stops when no suffixes remain or the target length is reached.

The rank of a group of equal prefixes is their minimum address. Within a repeated passage,
consecutive suffixes then have consecutive ranks, so one row (``address``, ``rank``, ``n``) encodes
a run of ``n`` suffixes. Spark shuffles and sorts runs; they are only expanded inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    flatten_bytes,
    coalesce_batches,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from scorewright.llm.frames import join_lookup
from scorewright.llm.windows import (
    RUNS_PER_BATCH,
    MinimizerRuns,
    doubling_shifts,
    pack_leading_bytes,
    iter_minimizer_runs,
)
from scorewright.workspace import Scratch

INITIAL_PREFIX_BYTES = 25
MINIMIZER_BYTES = 8
MAX_BUCKET_SUFFIXES = 2**20
BUCKETS_PER_LIMIT = 16
SUFFIXES_PER_BATCH = 2**16
# Runs of rank pairs are split where the first rank is a multiple of this, to bound sort group size.
CELL_RANKS = 128
# The runs are barely larger than their new ranks, so only the ranks of hot runs are worth broadcasting.
MAX_HOT_RANK_BYTES = 2**22

_RANKS_SCHEMA = "address long, rank long, n long"
_RANK_PAIR_COLUMNS = ["rank", "next_rank", "n"]
_PARTS_SCHEMA = "array<struct<skip long, size long, first long>>"


def find_tied_suffixes(
    regions: DataFrame,
    length: int,
    offset_bits: int,
    scratch: Scratch,
    max_bucket: int = MAX_BUCKET_SUFFIXES,
) -> DataFrame:
    """Return ranked runs of suffixes that share their first ``length`` bytes with another suffix.

    ``regions`` is a materialized table of disjoint regions. Addresses within a text differ only in
    their low ``offset_bits`` bits. ``max_bucket`` limits how many suffixes a task sorts at once.
    """
    initial_length = min(length, INITIAL_PREFIX_BYTES)
    ranks = _initial_ranks(regions, initial_length, max_bucket, scratch)
    for shift in doubling_shifts(initial_length, length):
        pairs = scratch.table(_pair_ranks(ranks, shift, offset_bits))
        if pairs.isEmpty():
            return pairs.drop("next_rank")
        ranks = _rerank_pairs(pairs, scratch)
    return ranks


def _initial_ranks(
    regions: DataFrame, length: int, max_bucket: int, scratch: Scratch
) -> DataFrame:
    """Rank suffixes by their first ``length`` bytes, bucketed by minimizer."""
    n_bytes = regions.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    n_buckets = n_bytes * BUCKETS_PER_LIMIT // max_bucket + 1

    def assign_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[MinimizerRuns, np.ndarray]]:
        for runs in iter_minimizer_runs(batches, length, min(length, MINIMIZER_BYTES)):
            yield runs, (mix64(runs.key) % np.uint64(n_buckets)).view(np.int64)

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_batches = (
            pa.record_batch({"bucket": bucket, "n": runs.n})
            for runs, bucket in assign_buckets(batches)
        )
        bucket_ids, counts = np.zeros((2, 0), np.int64)
        for batch in coalesce_batches(count_batches, RUNS_PER_BATCH):
            bucket_ids, inverse = np.unique(
                np.append(bucket_ids, batch["bucket"]), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, batch["n"])).astype(
                np.int64
            )
        yield pa.record_batch({"bucket": bucket_ids, "n": counts})

    def extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, bucket in assign_buckets(batches):
            sizes = runs.n + length - 1
            snippets = to_binary_array(
                runs.data.take(concat_ranges(runs.start, sizes)),
                sizes_to_offsets(sizes),
            )
            yield pa.record_batch(
                {"bucket": bucket, "address": runs.address, "bytes": snippets}
            )

    counts_by_bucket = regions.mapInArrow(
        count_suffixes, "bucket long, n long"
    ).groupBy("bucket")
    hot_buckets = scratch.table(
        counts_by_bucket.agg(F.sum("n").alias("n")).filter(F.col("n") > max_bucket)
    )
    snippets = regions.mapInArrow(
        extract_snippets, "bucket long, address long, bytes binary"
    )
    if hot_buckets.isEmpty():
        return _rank_within_partitions(snippets, length)
    snippets, lookup_col = join_lookup(
        snippets, {"bucket": F.col("bucket")}, hot_buckets, "n"
    )
    is_hot = F.col(lookup_col).isNotNull()
    return _rank_within_partitions(
        snippets.filter(~is_hot).drop(lookup_col), length
    ).union(_rank_exploded_suffixes(snippets.filter(is_hot), length, scratch))


def _rank_within_partitions(snippets: DataFrame, length: int) -> DataFrame:
    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            n_suffixes = np.diff(flatten_bytes(batch["bytes"])[1]) - length + 1
            for rows, n in _bounded_groups(batch, "bucket", n_suffixes):
                data, offsets = flatten_bytes(rows["bytes"])
                words, positions = pack_leading_bytes(data, length), concat_ranges(
                    offsets[:-1], n
                )
                word_offsets = {*range(0, length - 8, 8), max(length - 8, 0)}
                address = rows["address"].to_numpy()
                row_idx, offset, size, first_rank = _find_ties(
                    [words[s:].take(positions) for s in word_offsets], address, n
                )
                yield pa.record_batch(
                    {
                        "address": address[row_idx] + offset,
                        "rank": first_rank,
                        "n": size,
                    }
                )

    return (
        snippets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(rank_partition, _RANKS_SCHEMA)
    )


def _rank_exploded_suffixes(
    snippets: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Rank suffixes using one row per suffix, which distributes a bucket of any size across the cluster."""
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length))
    suffixes = scratch.table(
        snippets.withColumn("skip", offset).selectExpr(
            "address + skip AS address",
            f"substring(bytes, skip + 1, {length}) AS prefix",
        )
    )
    groups = suffixes.groupBy("prefix").agg(
        F.min("address").alias("rank"), F.count("*").alias("n")
    )
    tied_groups = scratch.table(groups.filter("n > 1"))
    joined_df, lookup_col = join_lookup(
        suffixes, {"prefix": F.col("prefix")}, tied_groups, "n"
    )
    return joined_df.selectExpr("address", f"{lookup_col}.rank", "1L AS n").dropna()


def _pair_ranks(ranks: DataFrame, shift: int, offset_bits: int) -> DataFrame:
    """Pair each ``rank`` with the ``next_rank`` ``shift`` bytes later, in runs where both are consecutive."""

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = np.zeros((3, 0), np.int64)
        for batch in filter(len, batches):
            current_runs = _merged(*(column.to_numpy() for column in batch.columns))
            buffered_runs = np.hstack([carryover, current_runs])
            yield _split_into_cells(
                *_intersect_runs(buffered_runs, current_runs, shift)
            )
            carryover = buffered_runs[
                :, buffered_runs[1] > buffered_runs[1, -1] - shift
            ]

    partitioned_df = ranks.repartition(
        F.shiftright("address", offset_bits)
    ).sortWithinPartitions("address")
    return partitioned_df.mapInArrow(
        build_pairs, "address long, rank long, next_rank long, n long"
    )


def _merged(address: np.ndarray, rank: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Merge adjacent sorted runs into an array with three rows: start, end and rank - start."""
    boundaries = run_offsets(address - sizes_to_offsets(n)[:-1], rank - address)
    return np.stack(
        [
            address[boundaries[:-1]],
            (address + n)[boundaries[1:] - 1],
            (rank - address)[boundaries[:-1]],
        ]
    )


def _intersect_runs(
    left_runs: np.ndarray, right_runs: np.ndarray, shift: int
) -> tuple[np.ndarray, ...]:
    """Return each overlap's address, both ranks and size, with ``right_runs`` moved back by ``shift``."""
    first_idx = np.searchsorted(left_runs[1], right_runs[0] - shift, "right")
    counts = np.searchsorted(left_runs[0], right_runs[1] - shift) - first_idx
    left = left_runs[:, concat_ranges(first_idx, counts)]
    right = np.repeat(right_runs, counts, axis=1)
    address = np.maximum(left[0], right[0] - shift)
    n = np.minimum(left[1], right[1] - shift) - address
    return address, address + left[2], address + shift + right[2], n


def _split_into_cells(
    address: np.ndarray, rank: np.ndarray, next_rank: np.ndarray, n: np.ndarray
) -> pa.RecordBatch:
    n_cells = (rank + n - 1) // CELL_RANKS - rank // CELL_RANKS + 1
    run_idx = parent_indices(sizes_to_offsets(n_cells))
    cell_start = concat_ranges(rank // CELL_RANKS, n_cells) * CELL_RANKS - rank[run_idx]
    start = np.maximum(cell_start, 0)
    end = np.minimum(cell_start + CELL_RANKS, n[run_idx])
    columns = [
        address[run_idx] + start,
        rank[run_idx] + start,
        next_rank[run_idx] + start,
        end - start,
    ]
    return pa.record_batch(columns, ["address", *_RANK_PAIR_COLUMNS])


def _rerank_pairs(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Sort the rank pairs and assign each still-tied suffix the minimum address sharing its pair.

    Identical runs are deduplicated before sorting and joined back, so a passage found in every
    document does not cause skew. Equal pairs belong to runs with the same cell and rank difference,
    and each such group has at most CELL_RANKS^2 / 2 distinct runs.
    """

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            for rows, n in _bounded_groups(batch, "group", batch["n"].to_numpy()):
                keys = [
                    concat_ranges(rows[name].to_numpy(), n).view(np.uint64)
                    for name in _RANK_PAIR_COLUMNS[:2]
                ]
                has_duplicate = rows["copies"].to_numpy() > 1
                row_idx, offset, size, first_rank = _find_ties(
                    keys, rows["address"].to_numpy(), n, has_duplicate
                )
                parts = pa.StructArray.from_arrays(
                    [offset, size, first_rank], ["skip", "size", "first"]
                )
                row_offsets = run_offsets(row_idx)
                tied_runs = rows.select([*_RANK_PAIR_COLUMNS, "copies"]).take(
                    row_idx[row_offsets[:-1]]
                )
                yield tied_runs.append_column(
                    "parts", pa.ListArray.from_arrays(row_offsets, parts)
                )

    new_ranks = scratch.table(
        pairs.groupBy(*_RANK_PAIR_COLUMNS)
        .agg(F.min("address").alias("address"), F.count("*").alias("copies"))
        .withColumn(
            "group", F.expr(f"xxhash64(rank DIV {CELL_RANKS}, next_rank - rank)")
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            rank_partition,
            f"rank long, next_rank long, n long, copies long, parts {_PARTS_SCHEMA}",
        )
    )
    join_keys = {key: F.col(key) for key in _RANK_PAIR_COLUMNS}
    joined_df, lookup_col = join_lookup(
        pairs, join_keys, new_ranks, "copies", max_broadcast_bytes=MAX_HOT_RANK_BYTES
    )
    return joined_df.selectExpr("address", f"inline({lookup_col}.parts)").selectExpr(
        "address + skip AS address", "first AS rank", "size AS n"
    )


def _bounded_groups(
    batch: pa.RecordBatch, key: str, n: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows and their suffix counts in cache-sized chunks, without splitting a group."""
    group_offsets = run_offsets(batch[key].to_numpy())
    for group_slice in slice_by_size(
        np.add.reduceat(n, group_offsets[:-1]), SUFFIXES_PER_BATCH
    ):
        row_slice = slice(
            int(group_offsets[group_slice.start]), int(group_offsets[group_slice.stop])
        )
        yield batch[row_slice], n[row_slice]


def _find_ties(
    keys: Sequence[np.ndarray],
    address: np.ndarray,
    n: np.ndarray,
    has_duplicate: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Rank the suffixes of the given runs by key, and find the tied parts of each run.

    Returns each part's run index, offset within the run, size and first rank. All suffixes of a
    run flagged in ``has_duplicate`` count as tied.
    """
    order, group_offsets = _group_by_key(keys)
    sizes = np.diff(group_offsets)
    addresses = concat_ranges(address, n)
    offsets = sizes_to_offsets(n)
    rank = np.empty_like(addresses)
    is_tied = np.empty(len(addresses), bool)
    rank[order] = np.repeat(
        np.minimum.reduceat(addresses.take(order), group_offsets[:-1]), sizes
    )
    is_tied[order] = np.repeat(sizes > 1, sizes)
    if has_duplicate is not None:
        is_tied |= np.repeat(has_duplicate, n)

    run_idx = parent_indices(offsets)
    part_offsets = run_offsets(run_idx, rank - addresses, is_tied)
    is_tied_part = is_tied[part_offsets[:-1]]
    start = part_offsets[:-1][is_tied_part]
    return (
        run_idx[start],
        start - offsets[run_idx[start]],
        np.diff(part_offsets)[is_tied_part],
        rank[start],
    )


def _group_by_key(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that makes equal keys adjacent, and the group offsets within it.

    Sorts once by hash, falling back to a lexicographic sort if a hash collision is detected.
    """
    hashes = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        hashes ^= key
        hashes ^= hashes >> np.uint64(32)
        hashes *= GOLDEN_RATIO
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    hashes &= ~index_mask
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    hashes.sort()
    order = (hashes & index_mask).view(np.int64)
    group_offsets = run_offsets(*(key.take(order) for key in keys))
    if len(group_offsets) > len(run_offsets(hashes | index_mask)):
        order = np.lexsort(keys)
        group_offsets = run_offsets(*(key.take(order) for key in keys))
    return order, group_offsets
