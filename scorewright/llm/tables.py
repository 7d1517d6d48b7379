"""Reader for the standard corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
