"""Best-fit bin packing of pieces into sequences, in bulk-synchronous iterations.

Each piece longer than half the capacity starts its own sequence. Every iteration then sorts the
pending pieces and the gaps (free space in a sequence) together by descending size, and matches them
like parentheses: a gap opens and a piece closes. Each piece therefore gets the smallest gap that
fits it and was not taken by a higher-ranked piece. A matched pair has the same nesting depth, which
is a running sum, so all matches are found in parallel. Gaps then shrink by the length placed in them.

An iteration places about half of the pending pieces or more, and shuffles only numeric columns. Rows
are partitioned into ranges by (size, is_gap, salt), so a common piece length does not cause skew.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.frames import temp_column_name
from scorewright.workspace import Scratch, materialize_as_parquet

# Gaps and pieces each get at most this many ranges, or one per size. Only counts reach the driver.
MAX_RANGES = 2**19
# Maximum number of piece lengths at which the lower bound on new sequences is evaluated.
MAX_BOUND_LENGTHS = 1024
# Caps the slots that gaps provide at this multiple of what the pending pieces need.
SLOT_SURPLUS = 4

_RANGE_KEYS = ["size", "is_gap", "salt"]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row is placed exactly once, including duplicates, and a sequence's pieces are contiguous
    from offset 0. Ties are broken by input order. Sequence ids are unique but not consecutive. A
    null or out-of-range length raises ``ValueError``. Empty input returns an empty DataFrame.
    """
    serial_col = temp_column_name()
    indexed_df = pieces.withColumn(serial_col, F.monotonically_increasing_id())
    materialized_df = materialize_as_parquet(
        indexed_df.drop("sequence_id", "offset"), "pieces"
    )
    length = F.col("length").cast("long")
    if not materialized_df.where(
        length.isNull() | ~length.between(1, capacity)
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    is_large = 2 * length > capacity
    state = materialized_df.select(
        F.col(serial_col).alias("serial"),
        length.alias("length"),
        F.when(is_large, F.col(serial_col)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.when(is_large, capacity - length).alias("gap"),
    )
    placements = _compute_placements(state, capacity).withColumnRenamed(
        "serial", serial_col
    )
    large_piece_cols = {
        "sequence_id": F.col(serial_col),
        "offset": F.lit(0).cast("long"),
    }
    return (
        materialized_df.where(is_large)
        .withColumns(large_piece_cols)
        .drop(serial_col)
        .union(
            materialized_df.where(~is_large)
            .join(placements, serial_col)
            .drop(serial_col)
        )
    )


def _compute_placements(state: DataFrame, capacity: int) -> DataFrame:
    """Iterate until all pending pieces are placed, and materialize their sequence ids and offsets.

    In ``state``, a null ``sequence_id`` marks a pending piece, and one row per sequence holds its ``gap``.
    """
    spark = state.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = max(1, min(n_partitions, MAX_RANGES // capacity))
    next_id = (state.agg(F.max("serial")).first()[0] or 0) + 1
    with Scratch(spark, "sweeps") as scratch:
        states = [state.limit(0)]
        while True:
            entries = _gaps_and_pending_pieces(state, n_salts)
            ranges = (
                entries.groupBy(*_RANGE_KEYS)
                .agg(F.count("*").alias("n"))
                .toArrow()
                .to_pandas()
            )
            if ranges["is_gap"].all():
                break
            new_ids = range(next_id, next_id + _min_new_sequences(ranges, capacity))
            next_id = new_ids.stop
            new_entries, new_ranges = _empty_sequences(
                state, new_ids, capacity, n_salts
            )
            depths = _range_start_depths(pd.concat([ranges, new_ranges]))
            matches = _match_pieces_to_slots(
                entries.union(new_entries), spark.createDataFrame(depths)
            )
            state = scratch.table(_next_state(matches, capacity))
            states.append(state)
        placements = (
            reduce(DataFrame.union, states)
            .select("serial", "sequence_id", "offset")
            .dropna()
        )
        return materialize_as_parquet(placements, "places")


def _gaps_and_pending_pieces(state: DataFrame, n_salts: int) -> DataFrame:
    """Return the open gaps and pending pieces with their range keys."""
    return state.where("gap > 0 OR sequence_id IS NULL").selectExpr(
        "coalesce(sequence_id, serial) AS id",
        "coalesce(gap, length) AS size",
        "sequence_id IS NOT NULL AS is_gap",
        f"coalesce(sequence_id, serial) % {n_salts} AS salt",
    )


def _min_new_sequences(ranges: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the new sequences needed, so that none is opened unnecessarily.

    Pieces of at least a given length need both enough total space and enough slots in gaps of at
    least that length.
    """
    gap_counts, piece_counts = (
        np.bincount(subset["size"], subset["n"], capacity + 1).astype(np.int64)
        for subset in (ranges[ranges["is_gap"]], ranges[~ranges["is_gap"]])
    )
    sizes = np.arange(capacity + 1)
    volume_bound = (
        np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max() / capacity
    )
    lengths = np.flatnonzero(piece_counts)[::-1]
    count_bound = max(
        (piece_counts[length:].sum() - gap_counts @ (sizes // length))
        / (capacity // length)
        for length in lengths[:: len(lengths) // MAX_BOUND_LENGTHS + 1]
    )
    return int(np.ceil(max(volume_bound, count_bound, 0)))


def _empty_sequences(
    state: DataFrame, ids: range, capacity: int, n_salts: int
) -> tuple[DataFrame, pd.DataFrame]:
    """Return new sequences as full-capacity gaps, along with their count per range."""
    entries = state.sparkSession.range(ids.start, ids.stop).selectExpr(
        "id", f"{capacity}L AS size", "true AS is_gap", f"id % {n_salts} AS salt"
    )
    counts = [
        len(ids[(salt - ids.start) % n_salts :: n_salts]) for salt in range(n_salts)
    ]
    ranges = pd.DataFrame(
        {"size": capacity, "is_gap": True, "salt": range(n_salts), "n": counts}
    )
    return entries, ranges


def _range_start_depths(ranges: pd.DataFrame) -> pa.Table:
    """Compute each range's starting nesting depth and the ``step`` by which each row changes it.

    A gap that fits the longest pending piece several times provides that many slots. A gap too
    small for the shortest pending piece is dropped permanently.
    """
    pending = ranges[~ranges["is_gap"]]
    max_length = pending["size"].max()
    ranges = ranges[ranges["size"] >= pending["size"].min()].sort_values(
        _RANGE_KEYS, ascending=False
    )
    n_large_gaps = ranges["n"][ranges["is_gap"] & (ranges["size"] >= max_length)].sum()
    max_slots = SLOT_SURPLUS * (pending["n"].sum() // n_large_gaps + 1)
    slots = np.clip(ranges["size"] // max_length, 1, max_slots)
    step = np.where(ranges["is_gap"], slots, -1)
    delta = step * ranges["n"].to_numpy()
    depths = ranges[_RANGE_KEYS].assign(step=step, before=np.cumsum(delta) - delta)
    return pa.Table.from_pandas(depths, preserve_index=False)


def _match_pieces_to_slots(entries: DataFrame, depths: DataFrame) -> DataFrame:
    """Return each slot with its matched piece, if any, plus the unmatched pieces.

    The depth crosses each level at most twice per size, so a level has at most 2 * capacity rows.
    Slots and pieces alternate within a level.
    """
    rank = F.row_number().over(Window.partitionBy(*_RANGE_KEYS).orderBy("id")) - 1
    levels = "explode(if(is_gap, sequence(depth + 1, depth + step), array(depth)))"
    level_window = "OVER (PARTITION BY level ORDER BY size DESC, is_gap DESC)"
    return (
        entries.join(F.broadcast(depths), _RANGE_KEYS)
        .withColumn("depth", F.col("before") + rank * F.col("step"))
        .selectExpr("id", "size", "is_gap", f"{levels} AS level")
        .selectExpr(
            f"if(is_gap, lead(id) {level_window}, id) AS serial",
            f"if(is_gap, lead(size) {level_window}, size) AS length",
            "if(is_gap, id, null) AS sequence_id",
            "if(is_gap, size, null) AS gap",
            f"is_gap OR lag(id) {level_window} IS NULL AS stays",
        )
        .where("stays")
    )


def _next_state(matches: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces and record each sequence's remaining gap on one row."""
    sequence_window = (
        "PARTITION BY coalesce(sequence_id, serial) ORDER BY length DESC, serial"
    )
    cumulative_length = (
        f"coalesce(sum(length) OVER ({sequence_window} ROWS UNBOUNDED PRECEDING), 0)"
    )
    is_last = f"lead(sequence_id) OVER ({sequence_window}) IS NULL"
    return matches.selectExpr(
        "serial",
        "length",
        "sequence_id",
        f"{capacity} - gap + {cumulative_length} - length AS offset",
        f"if({is_last}, nullif(gap - {cumulative_length}, {capacity}), null) AS gap",
    ).where("serial IS NOT NULL OR gap > 0")
