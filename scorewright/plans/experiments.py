"""Queries that compare models and training strategies on held-out examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.model import feature_names
from scorewright.operators import experiments
from scorewright.operators.network import TWO_CLASS_NETWORK
from scorewright.plans import inputs
from scorewright.sources.numeric import NUMERIC_FEATURES
from scorewright.sources.tables import SPARSE_WIDTHS


def holdout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trainable point's split and score, so any holdout metric can be recomputed."""
    points = inputs.trainable_points(spark, sf_dir)
    scored = experiments.split_and_score(points, "point_id", NUMERIC_FEATURES)
    return scored.select("point_id", "label", "side", "score", "prediction")


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the test error after training on 25, 50, 75 and 100% of the numeric training set."""
    examples = inputs.numeric_examples(spark, sf_dir)
    return experiments.compute_learning_curve(examples, "line_id", NUMERIC_FEATURES)


def repeated_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weights, error rate and ROC AUC for five independent 80/20 splits of the points."""
    points = inputs.trainable_points(spark, sf_dir)
    return experiments.repeat_holdout(points, "point_id", NUMERIC_FEATURES)


def rebalancing_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how downsampling the training negatives affects errors on the full test set."""
    examples = inputs.sparse_examples(spark, sf_dir, "imbalanced_lines", n_classes=2)
    features = feature_names(SPARSE_WIDTHS["imbalanced_lines"])
    return experiments.compare_rebalancing(examples, "line_id", features)


def compare_logistic_and_mlp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the accuracy of logistic regression and the binary MLP on the same split."""
    examples = inputs.sparse_examples(spark, sf_dir, "two_class_lines", n_classes=2)
    return experiments.compare_with_network(examples, "line_id", TWO_CLASS_NETWORK)
