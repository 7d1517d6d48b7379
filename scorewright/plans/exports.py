"""Queries that export text files and return the result of reading them back.

Files are written under ``output``, which defaults to a new temporary path in the shared directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.jobs.conversion import convert_numeric_to_sparse
from scorewright.operators import sampling
from scorewright.operators.curves import ThresholdSweep
from scorewright.operators.predictions import filter_valid_predictions
from scorewright.sources.exports import PREDICTION_LOG, PREDICTIONS, READABLE_ROC
from scorewright.sources.numeric import NUMERIC_FEATURES, NUMERIC_WIDTH
from scorewright.sources.screening import get_valid_lines
from scorewright.sources.sparse import parse_fixed_width
from scorewright.sources.tables import read_table, table_path
from scorewright.sources.text import scan_text
from scorewright.workspace import cached, new_temp_path

log = logging.getLogger(__name__)


def export_predictions_text(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export (label, prediction) pairs to a single file in ``res`` and count lines per pair."""
    output = output or new_temp_path(spark, "predictions")
    PREDICTIONS.write(
        filter_valid_predictions(read_table(spark, sf_dir, "prediction_log")), output
    )
    return _count_lines_by_pair(PREDICTIONS.read(spark, output))


def export_roc_text(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the exact ROC curve to one human-readable file in ``ROC`` and return its points."""
    output = output or new_temp_path(spark, "curve")
    with cached(
        ThresholdSweep.exact(read_table(spark, sf_dir, "case_scores")).roc_curve()
    ) as curve:
        READABLE_ROC.write(curve, output)
    return READABLE_ROC.read(spark, output)


def write_append(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid predictions to ``log`` in two batches; count lines per (label, prediction)."""
    output = output or new_temp_path(spark, "prediction-log")
    predictions = filter_valid_predictions(read_table(spark, sf_dir, "prediction_log"))
    for batch in sampling.sides(sampling.split(predictions, "case_id", 0.5)):
        PREDICTION_LOG.append(batch, output)
    return _count_lines_by_pair(PREDICTION_LOG.read(spark, output))


def convert_csv_to_libsvm(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the valid numeric lines to LIBSVM text in ``libsvm`` and read the examples back."""
    output = output or new_temp_path(spark, "conversion")
    line_counts = convert_numeric_to_sparse(
        spark, table_path(sf_dir, "numeric_lines"), output
    )
    log.info(
        "Converted %d lines and set %d aside", line_counts.n_good, line_counts.n_bad
    )
    parsed = parse_fixed_width(scan_text(spark, f"{output}/libsvm"), NUMERIC_WIDTH)
    return get_valid_lines(parsed).select("label", *NUMERIC_FEATURES)


def _count_lines_by_pair(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("label", "prediction").agg(F.count("*").alias("n_lines"))
