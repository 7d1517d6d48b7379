"""Queries that compute binary classification metrics for ``case_scores`` at every threshold.

Cohorts are pooled unless stated otherwise, and rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.curves import ThresholdSweep
from scorewright.sources.tables import read_table


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix counts at every distinct score."""
    return _pooled_sweep(spark, sf_dir).confusion()


def thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct scores, ranked in descending order, with the case count for each."""
    return _pooled_sweep(spark, sf_dir).thresholds()


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact ROC curve from (0, 0) to (1, 1)."""
    return _pooled_sweep(spark, sf_dir).roc_curve()


def pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact precision-recall curve."""
    return _pooled_sweep(spark, sf_dir).pr_curve()


def area_under_roc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, ties as 0.5."""
    return (
        _pooled_sweep(spark, sf_dir)
        .summary()
        .select("n_pos", "n_neg", "area_under_roc")
    )


def area_under_pr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the area under the exact precision-recall curve, using the trapezoidal rule."""
    return (
        _pooled_sweep(spark, sf_dir).summary().select("n_pos", "n_neg", "area_under_pr")
    )


def precision_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return precision: the fraction of cases at or above each threshold that are positive."""
    return _pooled_sweep(spark, sf_dir).measures().select("threshold", "precision")


def recall_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recall: the fraction of positives that score at or above each threshold."""
    return _pooled_sweep(spark, sf_dir).measures().select("threshold", "recall")


def fpr_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the false positive rate: the fraction of negatives at or above each threshold."""
    return _pooled_sweep(spark, sf_dir).measures().select("threshold", "fpr")


def f1_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the F1 score at each threshold."""
    return _pooled_sweep(spark, sf_dir).measures().select("threshold", "f1")


def fbeta_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the F-beta score at each threshold, with beta 0.5 to favour precision."""
    return _pooled_sweep(spark, sf_dir).measures(beta=0.5).select("threshold", "f_beta")


def roc_curve_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact ROC curve for each cohort."""
    return _cohort_sweep(spark, sf_dir).roc_curve()


def areas_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact ROC AUC and PR AUC for each cohort."""
    summary = _cohort_sweep(spark, sf_dir).summary()
    return summary.select("cohort", "n_pos", "n_neg", "area_under_roc", "area_under_pr")


def best_threshold_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold with the highest F1 score for each cohort."""
    return _cohort_sweep(spark, sf_dir).best_threshold()


def roc_curve_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample the ROC curve to under 1,000 exact points, with omitted points within 0.006."""
    metrics = ThresholdSweep.binned(_scores(spark, sf_dir), steps=250).measures()
    return metrics.select("threshold", "fpr", F.col("recall").alias("tpr"))


def area_under_roc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.00075, in two scans and without shuffling the scores."""
    summary = ThresholdSweep.binned(_scores(spark, sf_dir), steps=1000).summary()
    return summary.select("n_pos", "n_neg", "area_under_roc")


def _scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "case_scores")


def _pooled_sweep(spark: SparkSession, sf_dir: str) -> ThresholdSweep:
    return ThresholdSweep.exact(_scores(spark, sf_dir))


def _cohort_sweep(spark: SparkSession, sf_dir: str) -> ThresholdSweep:
    return ThresholdSweep.exact(_scores(spark, sf_dir), by=["cohort"])
