"""Preview which input files match a set of glob patterns before running a training job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.globs import matches_glob, sibling_files_glob
from scorewright.sources.listing import split_root_and_pattern
from scorewright.sources.numeric import NUMERIC_WIDTH, parse_numeric
from scorewright.sources.screening import is_rejected_line, is_valid_line
from scorewright.sources.text import list_paths, scan_text

_LINE_COUNT_COLUMNS = ("n_lines", "n_bad", "n_pos", "n_neg")


def preview_selection(
    spark: SparkSession,
    source: str,
    patterns: Sequence[str],
    width: int = NUMERIC_WIDTH,
) -> DataFrame:
    """Return file and line counts per ``pattern`` and ``folder`` containing candidate files.

    ``n_files`` counts the folder's files and ``n_selected`` those that match. Only matching files
    are read. Their ``n_lines`` are broken down into invalid lines (``n_bad``) and numeric examples
    of class 1 (``n_pos``) or 0 (``n_neg``).
    """
    previews = (
        _preview_pattern(spark, source, pattern, width)
        for pattern in dict.fromkeys(patterns)
    )
    return reduce(DataFrame.union, previews)


def _preview_pattern(
    spark: SparkSession, source: str, pattern: str, width: int
) -> DataFrame:
    parsed_df = parse_numeric(scan_text(spark, source, pattern), width)
    line_counts_df = parsed_df.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_rejected_line()).alias("n_bad"),
        F.count_if(is_valid_line() & (F.col("label") == 1)).alias("n_pos"),
        F.count_if(is_valid_line() & (F.col("label") == 0)).alias("n_neg"),
    )
    _, full_pattern = split_root_and_pattern(spark, source, pattern)
    folder = F.regexp_replace("path", r"/?[^/]*\z", "")
    return (
        list_paths(spark, source, sibling_files_glob(pattern))
        .join(line_counts_df, "path", "left")
        .groupBy(F.lit(pattern).alias("pattern"), folder.alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(matches_glob(F.col("path"), full_pattern)).alias("n_selected"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _LINE_COUNT_COLUMNS),
        )
    )
