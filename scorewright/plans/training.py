"""Queries that fit a model on a whole table and return its weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.model import Model, feature_names
from scorewright.operators.logistic import fit_coded, fit_logistic
from scorewright.operators.logistic_groups import fit_by_group
from scorewright.operators.logistic_sparse import fit_sparse
from scorewright.operators.network import (
    THREE_CLASS_NETWORK,
    TWO_CLASS_NETWORK,
    NetworkSettings,
    fit_network,
)
from scorewright.plans import inputs
from scorewright.sources.numeric import NUMERIC_FEATURES
from scorewright.sources.ratings import RATING_FEATURES
from scorewright.workspace import cached, create_local_df


def logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return maximum-likelihood coefficients fitted on all trainable points, with intercept 0."""
    points = inputs.trainable_points(spark, sf_dir)
    with cached(points.select("label", *NUMERIC_FEATURES)) as train_df:
        return _coefficients_to_df(
            spark, fit_logistic(train_df, NUMERIC_FEATURES).model
        )


def logistic_fit_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic model on the six rating features and return its coefficients."""
    return _coefficients_to_df(
        spark, fit_coded(inputs.rating_examples(spark, sf_dir), RATING_FEATURES).model
    )


def logistic_fit_sparse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fitted weight and example count of each feature present in the wide examples."""
    examples = inputs.sparse_examples(spark, sf_dir, "wide_lines", n_classes=2)
    with cached(examples.select("line_id", "label", "indices", "values")) as train_df:
        return fit_sparse(train_df, "line_id")


def logistic_fit_by_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one model per dataset and return it with its class counts and mean log loss."""
    return fit_by_group(
        inputs.trainable_points(spark, sf_dir), NUMERIC_FEATURES, "dataset"
    )


def mlp_fit_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a 5-20-20-2 network on all two-class examples and return its 582 weights."""
    return _fit_network_weights(spark, sf_dir, "two_class_lines", TWO_CLASS_NETWORK)


def mlp_fit_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a 4-5-4-3 network on all three-class examples and return its 64 weights."""
    return _fit_network_weights(spark, sf_dir, "three_class_lines", THREE_CLASS_NETWORK)


def _coefficients_to_df(spark: SparkSession, model: Model) -> DataFrame:
    terms = [*zip(feature_names(len(model.weights)), model.weights), ("intercept", 0.0)]
    rows = ({"term": term, "weight": weight} for term, weight in terms)
    return create_local_df(spark, rows, "term string, weight double")


def _fit_network_weights(
    spark: SparkSession, sf_dir: str, table: str, network: NetworkSettings
) -> DataFrame:
    examples = inputs.sparse_examples(spark, sf_dir, table, network.n_classes)
    with cached(examples.select("line_id", "label", *network.features)) as train_df:
        weights = fit_network(train_df, "line_id", network).model.weights
    rows = ({"weight_no": i, "weight": weight} for i, weight in enumerate(weights))
    return create_local_df(spark, rows, "weight_no int, weight double")
