"""Jobs that train a logistic classifier on text input and evaluate it on a held-out test set.

``source`` is a text file, a directory tree of text files, or a line table. Invalid lines are
quarantined in ``output/rejected``, and each export gets its own directory under ``output``.
Rerunning a job overwrites these outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.draws import resolve_seed
from scorewright.jobs.evaluation import ALL_CURVES, evaluate_scores
from scorewright.jobs.settings import Metrics, JobSettings, JobReport
from scorewright.model import FitResult, feature_names
from scorewright.operators import sampling
from scorewright.operators.inspection import first_rows
from scorewright.operators.logistic import MAX_ITERATIONS, fit_coded, fit_logistic
from scorewright.operators.logistic_sparse import MAX_FEATURES, fit_wide
from scorewright.operators.predictions import error_rates
from scorewright.operators.scoring import apply_model
from scorewright.sources import exports
from scorewright.sources.numeric import NUMERIC_WIDTH, parse_numeric
from scorewright.sources.ratings import RATING_WIDTH, parse_ratings
from scorewright.sources.screening import screened
from scorewright.sources.sparse import parse_fixed_width, parse_sparse, restrict_classes
from scorewright.workspace import cached, scratch_released

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = JobSettings()
RARE_CLASS_SETTINGS = JobSettings(sampling.RARE_CLASS_TRAIN_FRACTION, seed=None)
RARE_CLASS_WIDTH = 5
# Equivalent to a standard normal prior on each weight.
WIDE_REG_PARAM = 1.0
RARE_CLASS_CURVES = (exports.ROC, exports.F1, exports.PRECISION, exports.RECALL)


@scratch_released()
def train_numeric(
    spark: SparkSession,
    source: str,
    output: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    *,
    width: int = NUMERIC_WIDTH,
    max_iterations: int = MAX_ITERATIONS,
    all_curves: bool = False,
) -> JobReport:
    """Train on comma-separated numeric features and export the test ROC curve to ``ROC``.

    ``all_curves`` also exports the precision-recall curve (``PR``) and these metrics by threshold:
    precision (``ACC``), ``recall``, ``fpr``, F1 (``fmeasure``) and F0.5 (``fbeta``).
    """
    curves = ALL_CURVES if all_curves else [exports.READABLE_ROC]
    parsed_df = parse_numeric(settings.lines(spark, source), width)
    with screened(parsed_df, output, settings.strict) as (valid_df, line_counts):
        train_df, test_df = settings.sides(valid_df)
        fit = fit_logistic(train_df, feature_names(width), max_iterations)
        test_metrics = _test_metrics(
            apply_model(test_df, fit.model), output, curves, settings
        )
    return JobReport(asdict(line_counts) | _fit_metrics(fit) | test_metrics, fit.model)


@scratch_released()
def train_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    *,
    width: int = RATING_WIDTH,
    max_iterations: int = MAX_ITERATIONS,
    known_only: bool = False,
) -> JobReport:
    """Train on categorical ratings, logging the first ten encoded examples as a sanity check.

    ``known_only`` rejects lines with unknown tokens instead of encoding those tokens as 0.
    """
    feature_cols = feature_names(width)
    parsed_df = parse_ratings(settings.lines(spark, source), width, known_only)
    with screened(parsed_df, output, settings.strict) as (valid_df, line_counts):
        for row in first_rows(valid_df).collect():
            codes = [row[name] for name in feature_cols]
            log.info(
                "%s:%d label %s features %s", row.path, row.line_no, row.label, codes
            )
        train_df, test_df = settings.sides(valid_df)
        fit = fit_coded(train_df, feature_cols, max_iterations)
        test_summary = error_rates(apply_model(test_df, fit.model)).first()
    test_metrics = {
        "n_test": test_summary.n_judged,
        "error_rate": test_summary.error_rate,
    }
    return JobReport(asdict(line_counts) | _fit_metrics(fit) | test_metrics, fit.model)


@scratch_released()
def train_rare_class(
    spark: SparkSession,
    source: str,
    output: str,
    settings: JobSettings = RARE_CLASS_SETTINGS,
    *,
    width: int = RARE_CLASS_WIDTH,
    max_iterations: int = MAX_ITERATIONS,
    thin_test: bool = True,
    even: bool = False,
) -> JobReport:
    """Train on sparse input after downsampling the negative class in each split.

    Exports the test predictions (``res``), the ROC curve (``ROC``) and these metrics by threshold:
    F1 (``fmeasure``), precision (``ACC``) and ``recall``. They are computed on the downsampled test
    set unless ``thin_test`` is false. ``even`` downsamples to equal class sizes. The report
    includes the seed so that an unseeded run can be reproduced.
    """
    feature_cols = feature_names(width)
    seed = resolve_seed(settings.seed)
    label = F.col("label_class")
    is_selected = F.col("kept")
    if not thin_test:
        is_selected |= (F.col("side") == sampling.TEST) & (label == 0)

    parsed_df = parse_fixed_width(settings.lines(spark, source), width)
    with screened(parsed_df, output, settings.strict) as (valid_df, line_counts):
        sampled_df = replace(settings, seed=seed).sample(valid_df)
        split_df = sampling.split_rebalanced(
            sampled_df, "line_id", settings.train_fraction, seed, even
        )
        with cached(
            split_df.filter(is_selected).select(
                "side", label.alias("label"), *feature_cols
            )
        ) as rebalanced_df:
            train_df, test_df = sampling.sides(rebalanced_df)
            class_counts = sampling.class_counts(train_df).first()
            fit = fit_logistic(train_df, feature_cols, max_iterations)
            predictions_df = apply_model(test_df, fit.model)
            exports.PREDICTIONS.write(predictions_df, output, settings.single_file)
            test_metrics = _test_metrics(
                predictions_df, output, RARE_CLASS_CURVES, settings
            )
    sampling_metrics = {
        "seed": seed,
        "train_pos": class_counts.n_pos,
        "train_neg": class_counts.n_neg,
    }
    return JobReport(
        asdict(line_counts) | sampling_metrics | _fit_metrics(fit) | test_metrics,
        fit.model,
    )


@scratch_released()
def train_wide(
    spark: SparkSession,
    source: str,
    output: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    *,
    width: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
    penalty: float = WIDE_REG_PARAM,
    max_features: int = MAX_FEATURES,
) -> JobReport:
    """Train on high-dimensional sparse input and export the test ROC curve to ``ROC``.

    Any feature index is accepted unless ``width`` is set. Lines with an out-of-range index or a
    label other than 0 or 1 are rejected. See ``fit_wide`` for ``penalty`` and ``max_features``.
    """
    parsed_df = restrict_classes(parse_sparse(settings.lines(spark, source), width), 2)
    with screened(parsed_df, output, settings.strict) as (valid_df, line_counts):
        train_df, test_df = settings.sides(valid_df)
        fit = fit_wide(train_df, "line_id", max_iterations, penalty, max_features)
        test_metrics = _test_metrics(
            apply_model(test_df, fit.model), output, [exports.ROC], settings
        )
    fit_metrics = {"n_train": fit.n_fitted, "width": fit.model.width}
    return JobReport(asdict(line_counts) | fit_metrics | test_metrics, fit.model)


def _fit_metrics(fit: FitResult) -> Metrics:
    weights = fit.model.named_weights()
    return {
        "n_train": fit.n_fitted,
        **(weights if fit.n_fitted else dict.fromkeys(weights)),
        "intercept": 0.0,
    }


def _test_metrics(
    predictions_df: DataFrame,
    output: str,
    curves: Sequence[exports.ExportSpec],
    settings: JobSettings,
) -> Metrics:
    summary = evaluate_scores(
        predictions_df, output, curves, single_file=settings.single_file
    )
    return {
        "n_test": summary.n_examples,
        "test_pos": summary.n_pos,
        "test_neg": summary.n_neg,
        "error_rate": summary.error_rate,
        "area_under_roc": summary.area_under_roc,
        "area_under_pr": summary.area_under_pr,
    }
