"""Model tables: Parquet with one row per model, written by training and read by scoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.formulas import is_finite
from scorewright.functions.numbers import all_finite
from scorewright.model import LOGISTIC, NETWORK, WIDE, Model
from scorewright.sources.folders import write_result
from scorewright.sources.screening import BadInputError
from scorewright.sources.tables import MODELS_SCHEMA
from scorewright.workspace import create_local_df

# The weight count must match the model's indices (which must be sorted) or its layer sizes.
_HAS_VALID_SHAPE = f"""(
    (indices IS NULL OR size(indices) = size(weights) AND indices = sort_array(indices))
    AND (kind != '{NETWORK}' OR forall(layers, size -> size > 0) AND size(weights) = aggregate(
        transform(layers, (size, at) -> zeroifnull((double(get(layers, at - 1)) + 1) * size)),
        0D, (total, more) -> total + more)))"""


def save_models(spark: SparkSession, models: Iterable[Model], output: str) -> str:
    """Write models to ``output/model``, overwriting any existing models, and return that path."""
    path = f"{output}/model"
    write_result(create_local_df(spark, map(vars, models), MODELS_SCHEMA), path)
    return path


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table without filtering out invalid rows."""
    return spark.read.schema(MODELS_SCHEMA).parquet(path)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load and validate the named model or, by default, the only model with finite weights."""
    models = read_models(spark, path)
    if name is not None:
        models = models.filter(F.col("model_name") == name)
    matches = (
        _filter_finite_models(models)
        .selectExpr("struct(*) AS model", f"{_HAS_VALID_SHAPE} AS fits")
        .take(2)
    )
    if len(matches) != 1:
        reason = (
            "several models, so name one"
            if matches
            else "no such model with finite weights"
        )
        raise BadInputError(f"{path} holds {reason}")
    [(model, has_valid_shape)] = matches
    if not has_valid_shape:
        raise BadInputError(
            f"The weights of {model.model_name} do not fit its layers or indices"
        )
    return Model(**model.asDict())


def filter_logistic_models(models: DataFrame, n_features: int) -> DataFrame:
    """Return the valid logistic models for dense examples with ``n_features`` features."""
    return _filter_valid_models(models).filter(
        (F.col("kind") == LOGISTIC) & (F.size("weights") == n_features)
    )


def filter_wide_models(models: DataFrame) -> DataFrame:
    """Return the valid logistic models for sparse examples."""
    return _filter_valid_models(models).filter(F.col("kind") == WIDE)


def filter_network_models(models: DataFrame, layers: Sequence[int]) -> DataFrame:
    """Return the valid networks with exactly the given layer sizes."""
    candidates = filter_networks_by_io_size(models, layers[0], layers[-1])
    return candidates.filter(F.col("layers") == F.lit(list(layers)))


def filter_networks_by_io_size(
    models: DataFrame, n_inputs: int, n_classes: int
) -> DataFrame:
    """Return the valid networks with the given input and output sizes and any hidden layers."""
    io_size_filter = f"try_element_at(layers, 1) = {n_inputs} AND try_element_at(layers, -1) = {n_classes}"
    return (
        _filter_valid_models(models)
        .filter(F.col("kind") == NETWORK)
        .filter(io_size_filter)
    )


def _filter_valid_models(models: DataFrame) -> DataFrame:
    return _filter_finite_models(models).filter(_HAS_VALID_SHAPE)


def _filter_finite_models(models: DataFrame) -> DataFrame:
    """Keep models with non-empty, all-finite weights and set non-finite thresholds to null."""
    has_finite_weights = (
        f"size(weights) > 0 AND forall(weights, weight -> {is_finite('weight')})"
    )
    threshold = F.when(all_finite("threshold"), F.col("threshold"))
    return models.filter(has_finite_weights).withColumn("threshold", threshold)
