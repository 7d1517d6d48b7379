"""Word count transformations shared by batch and streaming queries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.text import split_lines, split_words

SKETCH_MERGE_GROUPS = 256


def explode_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode each document into one ``line_text`` row per line."""
    return documents.select(F.explode(split_lines(F.col(text_col))).alias("line_text"))


def explode_words(lines: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each line into one ``word`` row per word, retaining ``keep_cols``."""
    return lines.select(
        *keep_cols, F.explode(split_words(F.col("line_text"))).alias("word")
    )


def word_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each ``word`` per group as ``n``, with partial aggregation before the shuffle."""
    return explode_words(lines, by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def top_words(counts: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their rank in ``place``.

    Ties are broken by code point order. Spark limits each task to ``k`` rows per group before
    the shuffle, so window partitions stay small.
    """
    window = Window.partitionBy(*by).orderBy(F.desc("n"), "word")
    ranked = counts.select(*by, F.row_number().over(window).alias("place"), "word", "n")
    return ranked.filter(F.col("place") <= k)


def frequent_words(
    lines: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find every ``word`` with relative frequency at least ``share``, in one pass and fixed memory.

    ``n_estimate`` is accurate to within ``error`` times the total word count, and no word below
    ``share - 2 * error`` is reported. Only frequent-items sketches are shuffled, and they are
    merged in two stages so that no task receives a sketch from every partition.
    """
    if not 0 < 2 * error < share:
        raise ValueError("The error must be positive and less than half the share")
    # The sketch's error is at most 3.5 / map size of the total count, and its map size exceeds
    # the number of items tracked.
    max_items = math.ceil(3.5 / error)
    sketches = (
        explode_words(
            lines.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS),
            ["merger"],
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items})").alias("sketch"),
            F.count("*").alias("n_words"),
        )
    )
    # Group by a constant so input with no words yields no rows; a global merge would fail on it.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        F.sum("n_words").alias("n_words"),
    )
    estimates = F.expr(
        f"inline(approx_top_k_estimate(sketch, {max_items})) AS (word, n_estimate)"
    )
    return (
        merged.select(estimates, "n_words")
        .filter(F.col("n_estimate") >= (share - error) * F.col("n_words"))
        .drop("n_words")
    )
