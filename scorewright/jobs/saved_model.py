"""Separate training and batch scoring jobs that share only a saved model directory.

``points`` is a Parquet path with feature columns ``f0``, ``f1``, ... and, for training, ``label``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorewright.functions.numbers import all_finite
from scorewright.model import DEFAULT_THRESHOLD, WIDE, Model, feature_names
from scorewright.operators.logistic import (
    MAX_ITERATIONS,
    fit_logistic,
    filter_trainable,
)
from scorewright.operators.predictions import filter_valid_predictions
from scorewright.operators.scoring import apply_model, score_logistic
from scorewright.sources.exports import PREDICTION_LOG
from scorewright.sources.folders import write_result
from scorewright.sources.models import filter_logistic_models, read_models, save_models
from scorewright.sources.numeric import NUMERIC_WIDTH, parse_numeric
from scorewright.sources.ratings import parse_ratings
from scorewright.sources.screening import BadInputError, LineCounts, screened
from scorewright.sources.sparse import parse_fixed_width, parse_sparse
from scorewright.sources.text import read_lines
from scorewright.workspace import cached, scratch_released

LINE_PARSERS = {
    "numeric": parse_numeric,
    "ratings": parse_ratings,
    "sparse": parse_fixed_width,
}


def train_and_save(
    spark: SparkSession,
    points: str,
    output: str,
    width: int = NUMERIC_WIDTH,
    threshold: float | None = DEFAULT_THRESHOLD,
    max_iterations: int = MAX_ITERATIONS,
) -> str:
    """Fit on all trainable rows, save the model to ``output/model``, and return that path."""
    feature_cols = feature_names(width)
    trainable_df = filter_trainable(spark.read.parquet(points), feature_cols)
    with cached(trainable_df.select("label", *feature_cols)) as train_df:
        fit = fit_logistic(train_df, feature_cols, max_iterations)
    return save_models(spark, [replace(fit.model, threshold=threshold)], output)


def score_from_saved(
    spark: SparkSession, points: str, models_path: str, width: int = NUMERIC_WIDTH
) -> DataFrame:
    """Score all rows with finite features, labelled or not, using the saved logistic models."""
    feature_cols = feature_names(width)
    valid_df = spark.read.parquet(points).filter(all_finite(*feature_cols))
    return score_logistic(
        valid_df,
        feature_cols,
        filter_logistic_models(read_models(spark, models_path), width),
    )


@scratch_released()
def score_lines(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    line_format: str,
    *,
    pattern: str | None = None,
    strict: bool = False,
    keep_log: bool = False,
) -> LineCounts:
    """Apply a model of any kind to text input in one of the ``LINE_PARSERS`` formats.

    Predictions overwrite ``output/scores``; invalid lines are quarantined in ``output/rejected``.
    ``keep_log`` also appends labels and predictions to the text log in ``output/log``.
    """
    if model.kind == WIDE and line_format != "sparse":
        raise BadInputError(f"A wide model reads sparse lines, not {line_format} ones")
    lines_df = read_lines(spark, source, pattern, strict)
    if model.kind == WIDE:
        parsed_df = parse_sparse(lines_df)
    else:
        parsed_df = LINE_PARSERS[line_format](lines_df, model.width)
    with screened(parsed_df, output, strict) as (valid_df, line_counts):
        predictions_df = apply_model(valid_df.drop("max_index"), model)
        write_result(predictions_df, f"{output}/scores")
        if keep_log:
            PREDICTION_LOG.append(filter_valid_predictions(predictions_df), output)
    return line_counts
