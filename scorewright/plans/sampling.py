"""Queries for class distributions, train/test splits, sampling and class rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators import sampling
from scorewright.operators.inspection import class_distribution
from scorewright.plans import inputs
from scorewright.sources.tables import read_table
from scorewright.workspace import materialize_as_parquet


def count_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and proportion of each truncated label per dataset."""
    return class_distribution(_points(spark, sf_dir), by=["dataset"])


def rebalance_fractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's negative-class downsampling rate and whether the rate is valid."""
    return sampling.downsampling_rates(_points(spark, sf_dir), by=["dataset"])


def split_seeded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to a split using a reproducible 60/40 random split."""
    return sampling.split(_points(spark, sf_dir), "point_id", 0.6, seed=11)


def split_unseeded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split valid imbalanced lines 80/20 without a seed. Assignments are stable across actions."""
    examples = inputs.sparse_examples(spark, sf_dir, "imbalanced_lines").select(
        "line_id", "label"
    )
    return sampling.split(examples, "line_id", 0.8, seed=None)


def sample_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible 10% sample of the points."""
    return sampling.sample(_points(spark, sf_dir), "point_id", 0.1, seed=11)


def sample_to_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible sample of approximately 1,000 raw numeric lines."""
    lines = read_table(spark, sf_dir, "numeric_lines").select(
        "line_id", "path", "line_text"
    )
    return sampling.sample_approx_size(lines, "line_id", 1000, seed=11)


def rebalance_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep all positive points and downsample the negatives at rate P/(N-P)."""
    return sampling.rebalance(_points(spark, sf_dir), "point_id", seed=11)


def rebalance_by_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample as in ``rebalance_classes``, using per-dataset class counts."""
    return sampling.rebalance(
        _points(spark, sf_dir), "point_id", seed=11, by=["dataset"]
    )


def split_and_rebalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split valid imbalanced lines 80/20 without a seed and flag the rows rebalancing retains."""
    examples = inputs.sparse_examples(spark, sf_dir, "imbalanced_lines").select(
        "line_id", "label"
    )
    return sampling.split_rebalanced(
        materialize_as_parquet(examples, "labels"), "line_id", 0.8, seed=None
    )


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labelled_points")
