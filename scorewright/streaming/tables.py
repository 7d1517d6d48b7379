"""Parquet sink tables for streaming jobs.

After a failure, Spark replays a micro-batch with the same ID. To keep writes idempotent, each batch
is written to its own directory, which is visible to readers only once it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession

from scorewright.sources.folders import FileSystemPath, escape_glob, write_result
from scorewright.workspace import create_local_df

COMPACTION_INTERVAL = 20
# Maximum number of times a log row is rewritten. The largest segments hold 20^3 batches.
COMPACTION_LEVELS = 3


class _Segments:
    """Directories that each store a range of batches, such as ``batch=7`` or ``batch=0-19``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._written_here: set[range] = set()

    def write(self, df: DataFrame, batches: range) -> None:
        """Write a segment, overwriting any previous attempt."""
        write_result(df, f"{self._folder}/{_segment_name(batches)}")
        self._written_here.add(batches)

    def current(self) -> list[range]:
        """Return the complete segments in batch order, excluding any contained in a larger one."""
        markers = FileSystemPath(self._spark, self._folder).file_sizes(
            "batch=*/_SUCCESS"
        )
        segment_bounds = (
            path.split("/")[0].removeprefix("batch=").split("-") for path in markers
        )
        complete = (
            range(int(bounds[0]), int(bounds[-1]) + 1) for bounds in segment_bounds
        )
        active: list[range] = []
        for batches in sorted(
            complete, key=lambda segment: (segment.start, -segment.stop)
        ):
            if not active or batches.start >= active[-1].stop:
                active.append(batches)
        return active

    def read(self, segments: Iterable[range]) -> DataFrame:
        """Read the rows of the given segments."""
        paths = [
            f"{escape_glob(self._folder)}/{_segment_name(batches)}"
            for batches in segments
        ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def retire(self, is_obsolete: Callable[[range], bool]) -> None:
        """Delete obsolete segments, but only those written by this instance."""
        obsolete = set(filter(is_obsolete, self._written_here))
        FileSystemPath(self._spark, self._folder).remove(
            [*map(_segment_name, obsolete)]
        )
        self._written_here -= obsolete


def _single_batch_range(batch_id: int) -> range:
    return range(batch_id, batch_id + 1)


def _segment_name(batches: range) -> str:
    return f"batch={batches[0]}" + (f"-{batches[-1]}" if len(batches) > 1 else "")


class BatchLog:
    """An append-only table of micro-batch rows, with tiered compaction.

    Every ``fold_every`` batches are compacted into one segment, every ``fold_every`` such segments
    into a larger one, and so on. A day of 2-second batches is then read from fewer than 50
    directories instead of 43,200.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._segments = _Segments(spark, folder, schema)
        self._fold_every = fold_every
        self._folded_before = 0

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same ID."""
        self._segments.write(df, _single_batch_range(batch_id))
        # Spark has committed all earlier batches, so none of them can be replayed.
        compaction_boundary = batch_id - batch_id % self._fold_every
        if compaction_boundary > self._folded_before:
            self._fold(compaction_boundary)
            self._folded_before = compaction_boundary

    def has_one_batch(self) -> bool:
        """Return whether exactly one batch is stored."""
        return [len(batches) for batches in self._segments.current()] == [1]

    def read(self) -> DataFrame:
        """Read the rows of all complete batches."""
        return self._segments.read(self._segments.current())

    def read_latest(self, batch_id: int) -> DataFrame:
        """Read the rows of the batch that was just added."""
        return self._segments.read([_single_batch_range(batch_id)])

    def _fold(self, before: int) -> None:
        active = self._segments.current()
        # Segments replaced by the previous compaction were retained for in-flight readers.
        self._segments.retire(lambda batches: batches not in active)
        for level in range(COMPACTION_LEVELS, 0, -1):
            span = self._fold_every**level
            eligible = [
                batches for batches in active if batches.start < before - before % span
            ]
            active = active[len(eligible) :]
            for bucket, group in groupby(
                eligible, lambda batches: batches.start // span
            ):
                if len(segments := list(group)) > 1:
                    compacted_df = self._segments.read(segments).hint("rebalance")
                    self._segments.write(
                        compacted_df, range(bucket * span, (bucket + 1) * span)
                    )


class TotalsTable:
    """A table of running aggregates with one row per key, upserted by each micro-batch.

    ``merges`` maps each value column to an aggregate function such as ``sum`` or ``max``; the other
    columns form the key. Batch order does not matter, so late rows need no watermark or streaming
    state.

    Rewriting all totals on every batch would get more expensive the longer a stream runs. Instead,
    each batch is stored as a delta that is merged on read, and every ``fold_every`` batches the
    deltas are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merges: Mapping[str, Callable[[str], Column]],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._totals = _Segments(spark, f"{folder}/totals", schema)
        self._changes = _Segments(spark, f"{folder}/changes", schema)
        self._merges = merges
        self._fold_every = fold_every

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch that has one row per key. Idempotent for a given ``batch_id``."""
        if batch_id % self._fold_every:
            self._changes.write(df, _single_batch_range(batch_id))
            return
        snapshot, deltas = self._current()
        snapshot_batch_id = snapshot[0].start if snapshot else -1
        if snapshot_batch_id >= batch_id:
            return
        if snapshot or deltas:
            stored_df = self._totals.read(snapshot).unionByName(
                self._changes.read(deltas)
            )
            df = self._merged(df.unionByName(stored_df))
        self._totals.write(df, _single_batch_range(batch_id))
        # Retain the previous snapshot and its deltas for in-flight readers.
        for segments in (self._totals, self._changes):
            segments.retire(lambda batches: batches.start < snapshot_batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last complete batch."""
        snapshot, deltas = self._current()
        stored_df = self._totals.read(snapshot).unionByName(self._changes.read(deltas))
        return self._merged(stored_df) if len(snapshot) + len(deltas) > 1 else stored_df

    def _current(self) -> tuple[list[range], list[range]]:
        """Return the latest snapshot segment, if any, and the delta segments after it."""
        snapshot = self._totals.current()[-1:]
        since = snapshot[0].stop if snapshot else 0
        return snapshot, [
            batches for batches in self._changes.current() if batches.start >= since
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in self._merges]
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._merges.items()
        )
        return df.groupBy(*keys).agg(*agg_exprs)
