"""Utilities for intermediate data: shared scratch storage, caching and small local DataFrames."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewright.sources.folders import FileSystemPath

_WRITE_CONF = {
    # Shuffle files are unused once a table is written, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each buffer several Arrow batches outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Bounds on numeric values per task. Below the minimum, scheduling overhead exceeds run time; above
# the maximum, the data no longer fits in the executor's cache.
MIN_TASK_VALUES = 2**16
MAX_TASK_VALUES = 2**24

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scorewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    _register_cleanup(
        frame.sparkSession,
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed


def materialize_as_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame like ``checkpoint_df``, but as compact, columnar Parquet."""
    path = new_temp_path(frame.sparkSession, purpose)
    _register_cleanup(frame.sparkSession, path)
    return _write_and_read_back(frame, path)


@contextmanager
def scratch_released() -> Iterator[None]:
    """On exit, delete files that ``checkpoint_df`` and ``materialize_as_parquet`` wrote in scope.

    Use as a context manager or decorator for code that produces metrics, models or its own output
    files and does not return a DataFrame.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def _register_cleanup(spark: SparkSession, own_folder: str) -> None:
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(_remove_folder, spark, own_folder)


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    parent, _, name = own_folder.rpartition("/")
    FileSystemPath(spark, parent).remove([name])


class Scratch:
    """Store a job's intermediate tables in the shared directory and delete them on exit.

    DataFrames used after the ``with`` block must not depend on these tables. Without a ``with``
    block, unreleased tables have the same lifetime as those from ``materialize_as_parquet``.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_temp_path(spark, purpose)
        self._names: dict[DataFrame, str] = {}
        _register_cleanup(spark, self._folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        _remove_folder(self._spark, self._folder)

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as a Parquet table that survives executor loss."""
        name = uuid.uuid4().hex
        table = _write_and_read_back(frame, f"{self._folder}/{name}")
        self._names[table] = name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``table`` without waiting for the context to exit."""
        FileSystemPath(self._spark, self._folder).remove(
            [self._names.pop(table) for table in tables]
        )


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    with settings(frame.sparkSession, _WRITE_CONF):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value != values[key]:
                spark.conf.set(key, value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost partitions are recomputed.

    Uses ``DISK_ONLY`` storage. Caching a table larger than the heap in memory would starve its
    readers of execution memory, and a small table is served from the page cache anyway.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a Parquet scan across all cores if it has too few partitions to use them.

    Only medium-sized inputs are shuffled. A large input already has more partitions than cores,
    and a single-partition input is faster to parse than to shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key) if 1 < df.rdd.getNumPartitions() <= cores / 2 else df
    )


def prepare_for_repeated_scans(rows: DataFrame, key: str, n_values: int) -> DataFrame:
    """Prepare a table of ``n_values`` numbers for hundreds of scans and drop its unique ``key``.

    The table is repartitioned in proportion to its size and sorted by key within partitions for a
    deterministic order. Checkpointing truncates its lineage, which Spark would otherwise serialize
    again for every scan.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    values_per_task = min(max(n_values / cores, MIN_TASK_VALUES), MAX_TASK_VALUES)
    repartitioned_df = rows.repartition(math.ceil(n_values / values_per_task), key)
    return checkpoint_df(repartitioned_df.sortWithinPartitions(key).drop(key))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, ignoring keys not in ``schema``."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor() as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
