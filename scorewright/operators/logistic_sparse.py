"""Logistic regression on high-dimensional sparse features, using MLlib's L-BFGS.

Examples have a unique key, a ``label`` of 0 or 1 and the arrays ``indices`` and ``values``. They
are scanned three times, so cache them first if they are expensive to recompute. The model has no
intercept.

Active features are reindexed, so cost depends on how many there are, not on the largest index.
L-BFGS broadcasts the weights to every executor and holds about twenty vectors of that size in one
process. Exceeding ``max_features`` therefore raises an error, and a higher limit requires more
memory in that process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.vectors import sparse_vector
from scorewright.model import DEFAULT_THRESHOLD, WIDE, FitResult, Model
from scorewright.operators.logistic import MAX_ITERATIONS, fit_vectors
from scorewright.sources.screening import BadInputError
from scorewright.sources.sparse import entries
from scorewright.workspace import (
    materialize_as_parquet,
    prepare_for_repeated_scans,
    scratch_released,
)

MAX_FEATURES = 2**24


@scratch_released()
def fit_wide(
    examples: DataFrame,
    key: str,
    max_iterations: int = MAX_ITERATIONS,
    penalty: float = 0.0,
    max_features: int = MAX_FEATURES,
) -> FitResult:
    """Fit a model with one weight per feature that is non-zero in at least one example.

    The objective is the total log loss plus ``penalty`` times half the sum of squared weights.
    Without this L2 penalty, rare features can overfit the few examples that contain them.
    """
    n_examples = examples.count()
    ridge = penalty / max(n_examples, 1)
    active_indices, weights = _fit(
        examples,
        key,
        _count_feature_usage(examples),
        max_iterations,
        ridge,
        max_features,
    )
    model = Model(
        WIDE,
        WIDE,
        weights.tolist(),
        threshold=DEFAULT_THRESHOLD,
        indices=active_indices.tolist(),
    )
    return FitResult(model, n_examples)


def fit_sparse(
    examples: DataFrame,
    key: str,
    max_iterations: int = MAX_ITERATIONS,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Fit the ``fit_wide`` model without regularisation and return its weights as a DataFrame.

    Returns one row per active ``feature_index``, with its ``weight`` and ``n_examples``, the number
    of examples in which it is non-zero.
    """
    usage = _count_feature_usage(examples)
    indices_and_weights = _fit(examples, key, usage, max_iterations, 0.0, max_features)
    broadcast_model = examples.sparkSession.sparkContext.broadcast(indices_and_weights)

    @F.arrow_udf("double")
    def lookup_weights(indices: pa.Array) -> pa.Array:
        active_indices, weights = broadcast_model.value
        return pa.array(weights[np.searchsorted(active_indices, indices.to_numpy())])

    return usage.withColumn("weight", lookup_weights("feature_index"))


def _count_feature_usage(examples: DataFrame) -> DataFrame:
    nonzero_df = examples.select(F.inline(entries())).filter(
        F.col("feature_value") != 0
    )
    counts_df = nonzero_df.groupBy("feature_index").agg(
        F.count("*").alias("n_examples")
    )
    return materialize_as_parquet(counts_df, "feature-usage")


@scratch_released()
def _fit(
    examples: DataFrame,
    key: str,
    usage: DataFrame,
    max_iterations: int,
    ridge: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the active feature indices, in ascending order, and their weights."""
    n_features, n_entries = usage.agg(F.count("*"), F.sum("n_examples")).first()
    if n_features > max_features:
        raise BadInputError(
            f"The examples use {n_features} features; the limit is {max_features}"
        )
    active_indices = np.sort(usage.select("feature_index").toArrow()[0].to_numpy())
    if not n_features:
        return active_indices, np.zeros(0)
    broadcast_indices = examples.sparkSession.sparkContext.broadcast(active_indices)
    vectors_df = examples.select(
        key, "label", sparse_vector(broadcast_indices).alias("features")
    )
    train_df = prepare_for_repeated_scans(vectors_df, key, n_entries)
    broadcast_indices.destroy()
    return active_indices, fit_vectors(train_df, max_iterations, ridge=ridge)
