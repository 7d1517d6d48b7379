"""Evaluation metrics for binary and multiclass predictions.

A row is valid for evaluation if its ``label`` and ``prediction`` are both finite. A valid row is
misclassified if they differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numbers import all_finite


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return rows with a finite label and prediction."""
    return predictions.filter(_is_valid_prediction())


def filter_misclassified(predictions: DataFrame) -> DataFrame:
    """Return valid rows whose prediction differs from the label."""
    return predictions.filter(_is_misclassified())


def error_rates(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute prediction counts, ``error_rate`` and ``accuracy`` per group.

    The counts are ``n_judged`` (valid rows), ``n_unjudged`` (invalid rows), ``n_wrong`` and
    ``n_correct``. Both rates are null for groups with no valid rows.
    """
    return (
        predictions.groupBy(*by)
        .agg(
            F.count_if(_is_valid_prediction()).alias("n_judged"),
            F.count_if(~_is_valid_prediction()).alias("n_unjudged"),
            F.count_if(_is_misclassified()).alias("n_wrong"),
        )
        .withColumn("n_correct", F.col("n_judged") - F.col("n_wrong"))
        .withColumn("error_rate", F.try_divide("n_wrong", "n_judged"))
        .withColumn("accuracy", F.try_divide("n_correct", "n_judged"))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and ``share_of_label`` per group and observed label/prediction pair."""
    counts_df = (
        filter_valid_predictions(predictions)
        .groupBy(*by, "label", "prediction")
        .agg(F.count("*").alias("n"))
    )
    label_total = F.sum("n").over(Window.partitionBy(*by, "label"))
    return counts_df.withColumn("share_of_label", F.col("n") / label_total)


def binary_confusion(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group for classes 0 and 1."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return predictions.groupBy(*by).agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in outcomes.items()
        )
    )


def _is_valid_prediction() -> Column:
    return all_finite("label", "prediction")


def _is_misclassified() -> Column:
    return _is_valid_prediction() & (F.col("label") != F.col("prediction"))
