"""Profiling of input data before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numbers import truncate
from scorewright.sources.screening import SKIPPED, is_rejected_line, is_valid_line


def file_sizes(lines_df: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_empty`` and ``n_chars`` for each ``path``.

    ``n_chars`` counts code points, excluding line endings.
    """
    return lines_df.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("line_text") == "").alias("n_empty"),
        F.sum(F.length("line_text")).alias("n_chars"),
    )


def first_rows(examples: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` examples by path and line number, with row number ``place``."""
    head_df = examples.orderBy("path", "line_no").limit(count)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("path", "line_no", F.struct("*").alias("row")))
    )
    return (
        head_df.agg(sorted_rows.alias("rows"))
        .select(F.posexplode("rows").alias("offset", "entry"))
        .select((F.col("offset") + 1).alias("place"), "entry.row.*")
    )


def sparse_file_report(
    parsed_df: DataFrame, by: Sequence[str] = ("path",)
) -> DataFrame:
    """Report each sparse file's line counts by status, first rejected line and inferred width."""
    return parsed_df.groupBy(*by).agg(
        F.count_if(is_valid_line()).alias("n_good"),
        F.count_if(F.col("reason") == SKIPPED).alias("n_skipped"),
        F.count_if(is_rejected_line()).alias("n_bad"),
        F.min(F.when(is_rejected_line(), F.col("line_no"))).alias("first_bad_line"),
        F.max(F.when(is_valid_line(), F.col("max_index")).otherwise(0)).alias(
            "max_index"
        ),
    )


def network_compatibility_report(
    parsed_df: DataFrame, n_inputs: int, n_classes: int
) -> DataFrame:
    """Check each sparse file's valid lines against a network's input and output sizes.

    Expects lines parsed without a fixed width. ``file_width`` is the file's largest feature index,
    which ``width_check`` classifies as ``too_narrow``, ``equal`` or ``too_wide``. ``n_too_wide``
    and ``n_bad_label`` count the lines that training would reject.
    """
    max_index = F.when(is_valid_line(), F.col("max_index")).otherwise(0)
    width = F.col("file_width")
    width_mismatch = F.when(width < n_inputs, "too_narrow").when(
        width > n_inputs, "too_wide"
    )
    return (
        parsed_df.groupBy("path")
        .agg(
            F.count_if(is_valid_line()).alias("n_good"),
            F.max(max_index).alias("file_width"),
            F.count_if(max_index > n_inputs).alias("n_too_wide"),
            F.count_if(is_valid_line() & ~F.col("label").isin(*range(n_classes))).alias(
                "n_bad_label"
            ),
        )
        .withColumn("width_check", width_mismatch.otherwise("equal"))
    )


def class_distribution(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and ``share`` of each ``label_class`` (truncated label) per group."""
    grouped = examples.groupBy(*by, truncate("label").alias("label_class"))
    counts_df = grouped.agg(F.count("*").alias("n"))
    return counts_df.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*by))
    )
