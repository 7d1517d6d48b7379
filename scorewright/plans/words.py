"""Batch word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.words import frequent_words, explode_lines, word_counts
from scorewright.sources.tables import read_table
from scorewright.workspace import repartition_for_parallelism


def count_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words across all documents, using the same tokenization as the streaming jobs."""
    return word_counts(
        explode_lines(
            repartition_for_parallelism(
                read_table(spark, sf_dir, "documents"), "doc_id"
            )
        )
    )


def frequent_words_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return inbox words with frequency >= 0.2%, with count error within 0.05% of total words."""
    return frequent_words(
        read_table(spark, sf_dir, "inbox_lines"), share=0.002, error=0.0005
    )
