"""Partition documents into size-bounded shards using extendible hashing.

A shard is named after the bit prefix shared by its id hashes. Starting from the empty prefix, a
bucket splits on the next bit only if it exceeds the limit. An id's shard can therefore be found from
the shard names alone, and as the corpus grows, a document only moves if its own shard splits.

The directory is computed from hashes and sizes alone, ten bits per pass, with one level per pass.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewright.llm.frames import doc_id, join_lookup, raw_text, temp_column_name
from scorewright.workspace import Scratch, materialize_as_parquet

HASH_BITS = 60
BITS_PER_PASS = 10
ID_BYTES = 8


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``n_bytes``, the size of a row's id and UTF-8 text, and ``shard``, such as ``b0110``.

    No shard exceeds ``max_bytes`` unless it contains a single row. Rows with the same id, or a null
    id, share a bucket that cannot be split; if it is too large it is spread over overflow shards, such
    as ``b0110-3-0-1``. Null text counts as empty, duplicate rows are kept, and empty input returns an
    empty DataFrame. Except for overflow shards, the result is independent of order and partitioning.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sized_df = docs.withColumn(
        "n_bytes", F.octet_length(raw_text()).cast("long") + ID_BYTES
    )
    lookup_cols, any_overflow = [], False
    with Scratch(docs.sparkSession, "buckets") as scratch:
        sizes = scratch.table(sized_df.select(id_hash().alias("hash"), "n_bytes"))
        for depth, directory, has_overflow in _directory_levels(
            sizes, max_bytes, scratch
        ):
            prefix = _hash_prefix(id_hash(), depth)
            sized_df, lookup_col = join_lookup(
                sized_df, {"prefix": prefix}, directory, "n_rows"
            )
            lookup_cols.append(lookup_col)
            any_overflow |= has_overflow
    if not lookup_cols:
        return sized_df.withColumn("shard", F.lit("b"))

    bucket = F.coalesce(*lookup_cols)
    sharded_df = sized_df.withColumn("shard", bucket["shard"])
    if not any_overflow:
        return sharded_df.drop(*lookup_cols)
    overflow_df = sharded_df.filter(bucket["overflows"]).drop(*lookup_cols)
    return (
        sharded_df.filter(~bucket["overflows"])
        .drop(*lookup_cols)
        .union(_assign_overflow_shards(overflow_df, max_bytes))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file, sorted by id, under ``path``, which must not exist."""
    partitioned_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    partitioned_df.write.partitionBy("shard").parquet(path, compression="zstd")


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_shards``. Filters on ``shard`` benefit from partition pruning."""
    return spark.read.schema(schema).parquet(path)


def id_hash() -> Column:
    """Return the ``HASH_BITS``-bit hash of a document's id. A prefix of it names the shard."""
    return F.shiftrightunsigned(F.xxhash64(doc_id()), 64 - HASH_BITS)


def _hash_prefix(hash_value: Column, depth: int) -> Column:
    return F.shiftright(hash_value, HASH_BITS - depth)


def _directory_levels(
    sizes: DataFrame, max_bytes: int, scratch: Scratch
) -> Iterator[tuple[int, DataFrame, bool]]:
    """Yield the global depth, directory and overflow flag of each pass that produces leaf buckets."""
    for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
        max_depth = min_depth + BITS_PER_PASS
        buckets = scratch.table(
            _compute_buckets(sizes, min_depth, max_depth, max_bytes)
        )
        is_unresolved = F.col("splits") & (F.col("depth") == max_depth)
        depth, has_overflow, has_unresolved = buckets.agg(
            F.max(F.when(~F.col("splits"), F.col("depth"))),
            F.bool_or("overflows"),
            F.bool_or(is_unresolved),
        ).first()
        if depth is not None:
            yield depth, materialize_as_parquet(
                _build_directory(buckets, depth), "directory"
            ), has_overflow
        if not has_unresolved:
            return
        prefix = _hash_prefix(F.col("hash"), max_depth)
        sizes, lookup_col = join_lookup(
            sizes, {"prefix": prefix}, buckets.filter(is_unresolved), "n_rows"
        )
        sizes = sizes.filter(F.col(lookup_col).isNotNull()).drop(lookup_col)


def _compute_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that exist from ``min_depth`` to ``max_depth``, and whether each splits."""

    def aggregate_stats(df: DataFrame, *keys: str | Column) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("n_bytes", "n_rows")),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )

    row_stats = sizes.selectExpr(
        "n_bytes", "1L AS n_rows", "hash AS least", "hash AS most"
    )
    cells = aggregate_stats(
        row_stats, _hash_prefix(F.col("least"), max_depth).alias("cell")
    )
    ancestors = cells.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    nodes = aggregate_stats(
        ancestors, "depth", F.expr(f"shiftright(cell, {max_depth} - depth) AS prefix")
    )

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("least").over(sibling_window) < F.max("most").over(sibling_window)
    )
    return (
        nodes.withColumn("comes_about", (F.col("depth") == min_depth) | parent_splits)
        .filter("comes_about")
        .selectExpr(
            "depth",
            "prefix",
            "n_rows",
            f"n_bytes > {max_bytes} AND least < most AS splits",
            f"n_bytes > {max_bytes} AND least = most AND n_rows > 1 AS overflows",
        )
    )


def _build_directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Build one directory entry per ``depth``-bit prefix; shallower buckets get several entries."""
    first_prefix = f"shiftleft(prefix, {depth} - depth)"
    last_prefix = f"shiftleft(prefix + 1, {depth} - depth) - 1"
    return buckets.filter("NOT splits").selectExpr(
        f"explode(sequence({first_prefix}, {last_prefix})) AS prefix",
        "'b' || substring(bin(shiftleft(1L, depth) | prefix), 2) AS shard",
        "n_rows",
        "overflows",
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign overflow shards of up to 2^k rows, each row at most ``max_bytes`` / 2^k in size.

    Rows are numbered within their input partition, so a hot id does not cause skew. They are
    materialized with the partition id, which could otherwise change on recomputation.
    """
    partition_col = temp_column_name()
    df = materialize_as_parquet(
        df.withColumn(partition_col, F.spark_partition_id()), "overflow"
    )
    k = F.expr(f"length(bin({max_bytes}L DIV n_bytes)) - 1")
    size_class_window = Window.partitionBy("shard", partition_col, k).orderBy(
        F.xxhash64(raw_text())
    )
    page = F.call_function(
        "shiftright", F.row_number().over(size_class_window).cast("long") - 1, k
    )
    return df.withColumn(
        "shard", F.concat_ws("-", "shard", partition_col, k, page)
    ).drop(partition_col)
