"""Batch jobs exposed as queries. Each writes to the shared directory and returns its report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorewright.jobs.logistic import (
    RARE_CLASS_WIDTH,
    train_numeric,
    train_rare_class,
    train_ratings,
    train_wide,
)
from scorewright.jobs.network import select_network, train_network
from scorewright.jobs.saved_model import score_from_saved, train_and_save
from scorewright.jobs.settings import JobSettings, JobReport
from scorewright.jobs.thresholds import read_tuned_predictions, tune_threshold
from scorewright.model import weight_names
from scorewright.operators.network import (
    THREE_CLASS_NETWORK,
    TWO_CLASS_NETWORK,
    NetworkSettings,
)
from scorewright.sources.numeric import NUMERIC_WIDTH
from scorewright.sources.ratings import RATING_WIDTH
from scorewright.sources.tables import table_path
from scorewright.workspace import new_temp_path, create_local_df

log = logging.getLogger(__name__)

# Matches files one directory deep whose name has a first number from 5 to 15, a second that
# starts with 6 or 7, and a third that starts with 2, 3 or 4.
SELECTED_FILES_GLOB = "*/{[5-9],1[0-5]}_[6-7]*_[2-4]*"
CANDIDATE_LAYERS = ((5, 2), (5, 5, 4, 2), TWO_CLASS_NETWORK.layers)


def job_numeric_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 60% of the numeric lines, test on the rest, and export the ROC curve."""
    source = table_path(sf_dir, "numeric_lines")
    output = new_temp_path(spark, "numeric")
    return _report_to_df(
        spark,
        train_numeric(spark, source, output),
        counts=["n_lines", "n_bad", "n_train", "n_test"],
        measures=[*weight_names(NUMERIC_WIDTH), "error_rate", "area_under_roc"],
    )


def job_selected_files_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the numeric job on the files matching ``SELECTED_FILES_GLOB`` and export all curves."""
    source = table_path(sf_dir, "numeric_lines")
    output = new_temp_path(spark, "selected")
    return _report_to_df(
        spark,
        train_numeric(
            spark,
            source,
            output,
            JobSettings(pattern=SELECTED_FILES_GLOB),
            all_curves=True,
        ),
        counts=["n_files", "n_lines", "n_bad", "n_train", "n_test"],
        measures=[
            *weight_names(NUMERIC_WIDTH),
            "error_rate",
            "area_under_roc",
            "area_under_pr",
        ],
    )


def job_categorical_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 60% of the rating lines and test on the rest."""
    source = table_path(sf_dir, "rating_lines")
    output = new_temp_path(spark, "ratings")
    return _report_to_df(
        spark,
        train_ratings(spark, source, output),
        counts=["n_lines", "n_bad", "n_train", "n_test"],
        measures=[*weight_names(RATING_WIDTH), "error_rate"],
    )


def job_rebalanced_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on a downsampled 80/20 split of imbalanced data; export predictions and four curves."""
    source = table_path(sf_dir, "imbalanced_lines")
    output = new_temp_path(spark, "rare-class")
    return _report_to_df(
        spark,
        train_rare_class(spark, source, output),
        counts=["n_good", "n_bad", "train_pos", "train_neg", "test_pos", "test_neg"],
        measures=[
            *weight_names(RARE_CLASS_WIDTH),
            "intercept",
            "error_rate",
            "area_under_roc",
        ],
    )


def job_wide_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 60% of the wide lines, test on the rest, and export the ROC curve."""
    return _report_to_df(
        spark,
        train_wide(
            spark, table_path(sf_dir, "wide_lines"), new_temp_path(spark, "wide")
        ),
        counts=["n_good", "n_bad", "n_train", "n_test", "width"],
        measures=["error_rate", "area_under_roc", "area_under_pr"],
    )


def job_mlp_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a 5-20-20-2 network on 60% of the two-class lines and test it on the rest."""
    return _run_network_job(spark, sf_dir, "two_class_lines", TWO_CLASS_NETWORK)


def job_mlp_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a 4-5-4-3 network on 60% of the three-class lines and test it on the rest."""
    return _run_network_job(spark, sf_dir, "three_class_lines", THREE_CLASS_NETWORK)


def job_select_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train three architectures on the two-class lines and save the best on the validation set."""
    source = table_path(sf_dir, "two_class_lines")
    output = new_temp_path(spark, "network")
    candidates = [
        replace(TWO_CLASS_NETWORK, layers=layers) for layers in CANDIDATE_LAYERS
    ]
    return create_local_df(
        spark,
        (
            {
                "layers": report.model.model_name,
                "weights": report.model.weights,
                **report.figures,
            }
            for report in select_network(spark, source, output, candidates)
        ),
        "layers string, weights array<double>, n_train bigint, n_validation bigint, n_test bigint, "
        "train_correct bigint, validation_correct bigint, test_correct bigint, chosen boolean",
    )


def job_tune_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on imbalanced data, tune the threshold for F1, and return each example's prediction."""
    output = new_temp_path(spark, "tuned")
    report = tune_threshold(spark, table_path(sf_dir, "imbalanced_lines"), output)
    log.info("Tuned the threshold: %s", report.figures)
    return read_tuned_predictions(spark, output)


def job_train_save_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a model, then score all complete points, including unlabelled ones."""
    points_path = table_path(sf_dir, "labelled_points")
    model_path = train_and_save(spark, points_path, new_temp_path(spark, "saved"))
    return score_from_saved(spark, points_path, model_path).select(
        "point_id", "score", "prediction"
    )


def _run_network_job(
    spark: SparkSession, sf_dir: str, table: str, network: NetworkSettings
) -> DataFrame:
    return _report_to_df(
        spark,
        train_network(
            spark, table_path(sf_dir, table), new_temp_path(spark, "network"), network
        ),
        counts=["n_examples", "n_rejected", "n_train", "n_test", "n_correct"],
        measures=["accuracy"],
    )


def _report_to_df(
    spark: SparkSession,
    report: JobReport,
    counts: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    fields = [
        *(f"{name} bigint" for name in counts),
        *(f"{name} double" for name in measures),
    ]
    return create_local_df(spark, [report.figures], ", ".join(fields))
