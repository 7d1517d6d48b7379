"""Batch model scoring. Weights are shipped with the tasks, so the examples are never shuffled.

``models`` is a list of models or a model table; the result has one row per example and model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.batched import class_probabilities, sparse_margins
from scorewright.functions.columns import derive_columns
from scorewright.functions.formulas import dot, sigmoid
from scorewright.functions.numbers import nested_literal
from scorewright.model import NETWORK, WIDE, Model, feature_names
from scorewright.workspace import new_temp_path

Models = DataFrame | Sequence[Model]

# Maximum number of weights per scan of the examples. A model above the limit gets its own scan.
MAX_WEIGHTS_PER_SCAN = 1_000_000


def apply_model(examples: DataFrame, model: Model) -> DataFrame:
    """Score the examples with a single model of any kind and drop the feature columns."""
    if model.kind == WIDE:
        return score_sparse(examples, [model])
    features = feature_names(model.width)
    score_fn = predict_network if model.kind == NETWORK else score_logistic
    return score_fn(examples, features, [model]).drop(*features)


def score_logistic(
    examples: DataFrame, features: Sequence[str], models: Models
) -> DataFrame:
    """Add ``model_name``, ``score``, the model's threshold as ``cutoff``, and ``prediction``.

    The score is the probability of class 1. The prediction is 1 if the score is strictly above
    the threshold, 0 otherwise, and null if the model has no threshold.
    """

    def score_batch(batch: list[Model]) -> DataFrame:
        _check_widths(batch, features)
        weights = nested_literal(
            [list(model.weights) for model in batch], "array<array<double>>"
        )
        exploded = _explode_by_model(
            examples, batch, weights=weights, cutoff=_model_thresholds(batch)
        )
        scored = derive_columns(
            exploded, {}, {"score": sigmoid(dot("weights", features))}
        )
        return _with_prediction(scored.drop("weights"))

    return _scan_per_model_batch(models, score_batch)


def score_sparse(examples: DataFrame, models: Models) -> DataFrame:
    """Score sparse examples like ``score_logistic``, dropping ``indices`` and ``values``.

    Also adds ``margin``, the dot product of values and weights. Entries that a model has no
    weight for are excluded from the margin and counted in ``n_unknown``.
    """

    def score_batch(batch: list[Model]) -> DataFrame:
        margins = sparse_margins(batch)("indices", "values")
        exploded = _explode_by_model(
            examples, batch, answer=margins, cutoff=_model_thresholds(batch)
        )
        scored = exploded.selectExpr(
            "*", "answer.*", f"{sigmoid('answer.margin')} AS score"
        )
        return _with_prediction(scored.drop("answer", "indices", "values"))

    return _scan_per_model_batch(models, score_batch)


def predict_network(
    examples: DataFrame, features: Sequence[str], models: Models
) -> DataFrame:
    """Add ``model_name``, the ``probabilities`` array, and its argmax as ``prediction``.

    Ties resolve to the lowest class index.
    """

    def score_batch(batch: list[Model]) -> DataFrame:
        _check_widths(batch, features)
        exploded = _explode_by_model(
            examples, batch, probabilities=class_probabilities(batch)(*features)
        )
        argmax = F.array_position("probabilities", F.array_max("probabilities")) - 1
        return exploded.withColumn("prediction", argmax.cast("double"))

    return _scan_per_model_batch(models, score_batch)


def _scan_per_model_batch(
    models: Models, score_batch: Callable[[list[Model]], DataFrame]
) -> DataFrame:
    """Apply ``score_batch`` to the models, with at most one batch of a model table per query plan.

    A table with multiple batches takes one scan per batch, and the results are appended to a
    temporary Parquet dataset in the shared directory.
    """
    if not isinstance(models, DataFrame):
        return score_batch(list(models))
    batches = _iter_model_batches(
        Model(**row.asDict()) for row in models.toLocalIterator()
    )
    first_batch = next(batches)
    second_batch = next(batches, None)
    if second_batch is None:
        return score_batch(first_batch)
    scores_path = new_temp_path(models.sparkSession, "scores")
    for batch in chain([first_batch, second_batch], batches):
        score_batch(batch).write.mode("append").parquet(scores_path)
    return models.sparkSession.read.parquet(scores_path)


def _iter_model_batches(models: Iterable[Model]) -> Iterator[list[Model]]:
    batch, n_weights = [], 0
    for model in models:
        if batch and n_weights + len(model.weights) > MAX_WEIGHTS_PER_SCAN:
            yield batch
            batch, n_weights = [], 0
        batch.append(model)
        n_weights += len(model.weights)
    yield batch


def _check_widths(batch: list[Model], features: Sequence[str]) -> None:
    for model in batch:
        if model.width != len(features):
            message = f"takes {model.width} features, not {len(features)}"
            raise ValueError(f"{model.model_name} {message}")


def _explode_by_model(
    examples: DataFrame, batch: list[Model], **arrays: Column
) -> DataFrame:
    """Explode each example to one row per model, with its name and its element of each array."""
    model_names = nested_literal([model.model_name for model in batch], "array<string>")
    columns = {"model_name": model_names, **arrays}
    return examples.select(
        "*", F.inline(F.arrays_zip(*columns.values())).alias(*columns)
    )


def _model_thresholds(batch: list[Model]) -> Column:
    return nested_literal([model.threshold for model in batch], "array<double>")


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "prediction", (F.col("score") > F.col("cutoff")).cast("double")
    )
