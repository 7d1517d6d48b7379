"""Train a classifier on imbalanced data and tune its decision threshold.

With few positives, predicted probabilities rarely exceed 0.5. Downsampling the negatives is one
remedy; this job keeps them all and adjusts the threshold instead.
"""

from __future__ import annotations

import math
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.jobs.logistic import RARE_CLASS_WIDTH, DEFAULT_SETTINGS
from scorewright.jobs.settings import Metrics, JobSettings, JobReport
from scorewright.model import DEFAULT_THRESHOLD, feature_names
from scorewright.operators.curves import ThresholdSweep
from scorewright.operators.logistic import MAX_ITERATIONS, fit_logistic
from scorewright.operators.predictions import binary_confusion
from scorewright.operators.sampling import TEST, TRAIN, VALIDATION
from scorewright.operators.scoring import apply_model
from scorewright.sources.folders import escape_glob, write_result
from scorewright.sources.models import save_models
from scorewright.sources.screening import screened
from scorewright.sources.sparse import parse_fixed_width, restrict_classes
from scorewright.workspace import scratch_released

PREDICTIONS_SCHEMA = "line_id bigint, label double, side string, score double, threshold double, prediction double"


@scratch_released()
def tune_threshold(
    spark: SparkSession,
    source: str,
    output: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    *,
    width: int = RARE_CLASS_WIDTH,
    max_iterations: int = MAX_ITERATIONS,
) -> JobReport:
    """Train a model, select the threshold that maximizes validation F1, and evaluate on test data.

    Scores at or above the threshold predict 1. Models use a strict comparison, so the model saved
    to ``output/model`` stores the next smaller double as its threshold. Each example's split, score
    and prediction are written to ``output/scores``. Invalid lines, including those not labelled
    0 or 1, are quarantined in ``output/rejected``.
    """
    parsed_df = restrict_classes(
        parse_fixed_width(settings.lines(spark, source), width), 2
    )
    with screened(parsed_df, output, settings.strict) as (valid_df, line_counts):
        split_df = settings.split_in_three(valid_df)
        fit = fit_logistic(
            _filter_split(split_df, TRAIN), feature_names(width), max_iterations
        )
        sweep = ThresholdSweep.exact(
            apply_model(_filter_split(split_df, VALIDATION), fit.model), store=True
        )
        best_threshold = sweep.best_threshold().first().threshold
        threshold = DEFAULT_THRESHOLD if best_threshold is None else best_threshold
        model = replace(fit.model, threshold=math.nextafter(threshold, -math.inf))
        predictions_df = apply_model(split_df, model).select(
            "line_id",
            "label",
            "side",
            "score",
            F.lit(threshold).alias("threshold"),
            "prediction",
        )
        write_result(predictions_df, f"{output}/scores")
    if fit.n_fitted:
        save_models(spark, [model], output)
    test_metrics = _test_metrics(
        _filter_split(read_tuned_predictions(spark, output), TEST)
    )
    return JobReport(
        asdict(line_counts)
        | {"n_train": fit.n_fitted, "threshold": threshold}
        | test_metrics,
        model,
    )


def read_tuned_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by ``tune_threshold``."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(
        f"{escape_glob(output)}/scores"
    )


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("side") == split)


def _test_metrics(predictions_df: DataFrame) -> Metrics:
    metrics_df = binary_confusion(predictions_df).selectExpr(
        "tp + fp + fn + tn AS n_test",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )
    return metrics_df.first().asDict()
