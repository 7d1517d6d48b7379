"""Queries that score data with saved models, skipping corrupt or shape-incompatible models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.numbers import all_finite
from scorewright.model import DEFAULT_THRESHOLD
from scorewright.operators.curves import ThresholdSweep
from scorewright.operators.network import (
    THREE_CLASS_NETWORK,
    TWO_CLASS_NETWORK,
    NetworkSettings,
)
from scorewright.operators.predictions import error_rates
from scorewright.operators.scoring import predict_network, score_logistic, score_sparse
from scorewright.plans import inputs
from scorewright.sources.models import (
    filter_logistic_models,
    filter_network_models,
    filter_networks_by_io_size,
    filter_wide_models,
)
from scorewright.sources.numeric import NUMERIC_FEATURES, NUMERIC_WIDTH
from scorewright.sources.tables import read_table
from scorewright.workspace import materialize_as_parquet

_QUALITY_COLUMNS = (
    "model_name",
    "n_examples",
    "n_wrong",
    "error_rate",
    "area_under_roc",
)


def logistic_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logistic model's probability and prediction for points with finite features."""
    points = read_table(spark, sf_dir, "labelled_points").filter(
        all_finite(*NUMERIC_FEATURES)
    )
    models = filter_logistic_models(_read_saved_models(spark, sf_dir), NUMERIC_WIDTH)
    scored = score_logistic(points, NUMERIC_FEATURES, models)
    return scored.select("model_name", "point_id", "score", "prediction")


def logistic_score_sparse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each wide model's probability and unknown feature count per valid wide line."""
    examples = inputs.sparse_examples(spark, sf_dir, "wide_lines")
    scored = score_sparse(
        examples, filter_wide_models(_read_saved_models(spark, sf_dir))
    )
    return scored.select("model_name", "line_id", "score", "n_unknown")


def mlp_predict_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each two-class network's probabilities and prediction per valid two-class line."""
    return _predict_with_networks(spark, sf_dir, "two_class_lines", TWO_CLASS_NETWORK)


def mlp_predict_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each three-class network's probabilities and prediction per valid three-class line."""
    return _predict_with_networks(
        spark, sf_dir, "three_class_lines", THREE_CLASS_NETWORK
    )


def evaluate_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each logistic model's error rate and exact ROC AUC on current trainable points."""
    models = _with_default_threshold(
        filter_logistic_models(_read_saved_models(spark, sf_dir), NUMERIC_WIDTH)
    )
    points = inputs.trainable_points(spark, sf_dir)
    scored = score_logistic(points, NUMERIC_FEATURES, models)
    sweep = ThresholdSweep.exact(scored, by=["model_name", "cutoff"])
    return sweep.summary(F.col("cutoff")).select(*_QUALITY_COLUMNS)


def evaluate_wide_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each wide model's error rate and exact ROC AUC on wide lines labelled 0 or 1.

    Lines are ranked by margin because probabilities saturate at 0 or 1 on long lines, causing ties.
    """
    models = _with_default_threshold(
        filter_wide_models(_read_saved_models(spark, sf_dir))
    )
    scored = score_sparse(
        inputs.sparse_examples(spark, sf_dir, "wide_lines", n_classes=2), models
    )
    score_expr = "least(greatest(margin, -1e308), 1e308) AS score"
    predictions = materialize_as_parquet(
        scored.selectExpr("model_name", "label", "prediction", score_expr),
        "wide-answers",
    )
    auc_df = (
        ThresholdSweep.exact(predictions, by=["model_name"])
        .summary()
        .drop("n_wrong", "error_rate")
    )
    return (
        error_rates(predictions, by=["model_name"])
        .join(auc_df, "model_name")
        .select(*_QUALITY_COLUMNS)
    )


def evaluate_saved_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy for networks of any depth compatible with the two- or three-class lines."""

    def predict_table(table: str, network: NetworkSettings) -> DataFrame:
        models = filter_networks_by_io_size(
            _read_saved_models(spark, sf_dir), network.layers[0], network.n_classes
        )
        examples = inputs.sparse_examples(spark, sf_dir, table, network.n_classes)
        scored = predict_network(examples, network.features, models)
        return scored.select("model_name", "label", "prediction")

    binary_predictions = predict_table("two_class_lines", TWO_CLASS_NETWORK)
    predictions = binary_predictions.union(
        predict_table("three_class_lines", THREE_CLASS_NETWORK)
    )
    return error_rates(predictions, by=["model_name"]).select(
        "model_name", F.col("n_judged").alias("n_examples"), "n_correct", "accuracy"
    )


def error_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each logistic model's error rate on valid numeric lines, grouped by file."""
    models = _with_default_threshold(
        filter_logistic_models(_read_saved_models(spark, sf_dir), NUMERIC_WIDTH)
    )
    scored = score_logistic(
        inputs.numeric_examples(spark, sf_dir), NUMERIC_FEATURES, models
    )
    return error_rates(scored, by=["model_name", "path"]).select(
        "model_name",
        "path",
        F.col("n_judged").alias("n_examples"),
        "n_wrong",
        "error_rate",
    )


def _read_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "saved_models")


def _with_default_threshold(models: DataFrame) -> DataFrame:
    """Fill null thresholds with the default so that every model predicts a class."""
    return models.fillna({"threshold": DEFAULT_THRESHOLD})


def _predict_with_networks(
    spark: SparkSession, sf_dir: str, table: str, network: NetworkSettings
) -> DataFrame:
    models = filter_network_models(_read_saved_models(spark, sf_dir), network.layers)
    examples = inputs.sparse_examples(spark, sf_dir, table)
    probability_exprs = (
        f"probabilities[{i}] AS p{i}" for i in range(network.n_classes)
    )
    predictions = predict_network(examples, network.features, models)
    return predictions.selectExpr(
        "model_name", "line_id", "label", *probability_exprs, "prediction"
    )
