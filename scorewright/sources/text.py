"""Read text input as rows of ``line_id``, ``path``, ``line_no`` and ``line_text``.

The source is either text files or a line table (a Parquet table with those columns).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.globs import matches_glob
from scorewright.functions.joins import join_group_stats
from scorewright.sources.folders import FileSystemPath, escape_glob
from scorewright.sources.listing import FileListing, list_files, split_root_and_pattern
from scorewright.sources.screening import BadInputError
from scorewright.sources.tables import LINES_SCHEMA, is_table
from scorewright.workspace import create_local_df, repartition_for_parallelism

log = logging.getLogger(__name__)


def read_lines(
    spark: SparkSession, source: str, pattern: str | None = None, strict: bool = False
) -> DataFrame:
    """Read lines like ``scan_text``, including their IDs and line numbers."""
    if is_table(source):
        return repartition_for_parallelism(
            _read_line_table(spark, source, pattern), "line_id"
        )
    return number_lines(_with_fixed_splits(scan_text(spark, source, pattern, strict)))


def scan_text(
    spark: SparkSession, source: str, pattern: str | None = None, strict: bool = False
) -> DataFrame:
    """Read ``path`` and ``line_text`` from a text file, a directory tree or a line table.

    Does not shuffle. ``pattern`` is a glob matched against each file's full relative path. Other
    files are never opened, and directories that cannot contain a match are not listed. Wildcards
    in ``source`` expand to all matching files or trees, and returned paths then start at the first
    component with a wildcard.

    Spark cannot read names that start with a dot or an underscore. These are logged in a warning,
    or raise an error if ``strict`` is set. A colon in a local file name always raises an error.
    """
    if is_table(source):
        return _read_line_table(spark, source, pattern).select("path", "line_text")
    listing = list_files(spark, source, pattern)
    _check_hidden_files(listing, strict)
    if not listing.files:
        return create_local_df(
            spark, [], "path string, split_start bigint, line_text string"
        )
    is_unfiltered = split_root_and_pattern(spark, source, pattern)[1] is None
    paths = (
        [source]
        if is_unfiltered
        else [f"{listing.root}/{path}" for path in listing.files]
    )
    raw_df = spark.read.text([*map(escape_glob, paths)], recursiveFileLookup=True)
    return raw_df.select(*line_columns(spark, listing.root))


def list_paths(
    spark: SparkSession, source: str, pattern: str | None = None
) -> DataFrame:
    """Return the ``path`` of each file that ``scan_text`` would read, without reading any text."""
    if is_table(source):
        return _read_line_table(spark, source, pattern).select("path").distinct()
    files = list_files(spark, source, pattern).files
    return create_local_df(spark, ({"path": path} for path in files), "path string")


def line_columns(spark: SparkSession, source: str) -> list[Column]:
    """Build the ``scan_text`` columns for a text scan, with paths relative to ``source``."""
    root = FileSystemPath(spark, source).folder_uri()
    encoded = F.substr(F.col("_metadata.file_path"), F.lit(len(root) + 1))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return [
        F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    ]


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``line_id`` to rows that come directly from a text scan.

    The first pass counts the lines in each file split. The second offsets each row's position in
    its split by the line count of the file's preceding splits. No text is shuffled, and a file does
    not need to fit in one task.

    ``line_id`` is a hash of the path and line number, so a line's ID and its assignment in a seeded
    train/test split stay stable when other files are added or removed.
    """
    split_keys = ["path", "split_start"]
    indexed_df = scan_df.withColumn("place", F.monotonically_increasing_id())
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    split_stats = (
        indexed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .withColumn("last_line_no", cumulative_lines)
    )
    offset_from_end = F.col("last_place") - F.col("place")
    line_no = F.when(
        offset_from_end.between(0, F.col("n_lines") - 1),
        F.col("last_line_no") - offset_from_end,
    ).otherwise(
        F.raise_error(
            "The text files or their splits changed while they were being read"
        )
    )
    other_columns = [name for name in scan_df.columns if name not in split_keys]
    return (
        join_group_stats(indexed_df, split_stats, split_keys, size="n_lines")
        .withColumn("line_no", line_no)
        .select(
            F.xxhash64("path", "line_no").alias("line_id"),
            "path",
            "line_no",
            *other_columns,
        )
    )


def _read_line_table(spark: SparkSession, path: str, pattern: str | None) -> DataFrame:
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    return (
        lines if pattern is None else lines.filter(matches_glob(F.col("path"), pattern))
    )


def _check_hidden_files(listing: FileListing, strict: bool) -> None:
    # Hadoop parses the text before a colon in a checksum file's name as a URI scheme.
    unreadable = [path for path in listing.files if ":" in path.rpartition("/")[2]]
    if unreadable and listing.root.startswith("file:"):
        raise BadInputError(
            f"Spark cannot read local names with colons; rename {min(unreadable)}"
        )
    if listing.hidden:
        names = ", ".join(sorted(listing.hidden)[:10])
        message = (
            f"Spark skips {len(listing.hidden)} hidden names in {listing.root}: {names}"
        )
        if strict:
            raise BadInputError(message)
        log.warning(message)


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Plan the scan eagerly so every pass uses the same splits, regardless of executor count."""
    spark = scan_df.sparkSession
    java_rdd = scan_df._jdf.queryExecution().toRdd()
    java_df = spark._jsparkSession.internalCreateDataFrame(
        java_rdd, scan_df._jdf.schema(), False
    )
    return DataFrame(java_df, spark)
