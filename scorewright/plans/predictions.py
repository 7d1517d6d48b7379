"""Queries that evaluate the predictions in ``prediction_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.predictions import (
    confusion_matrix,
    error_rates,
    filter_misclassified,
)
from scorewright.sources.tables import read_table


def error_and_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error rate and accuracy for each evaluation run."""
    return error_rates(read_table(spark, sf_dir, "prediction_log"), by=["run_id"]).drop(
        "n_correct"
    )


def misclassified_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the misclassified cases for error analysis."""
    misclassified = filter_misclassified(read_table(spark, sf_dir, "prediction_log"))
    return misclassified.select("run_id", "case_id", "prediction", "label")


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's confusion matrix as counts by true and predicted class."""
    return confusion_matrix(read_table(spark, sf_dir, "prediction_log"), by=["run_id"])
