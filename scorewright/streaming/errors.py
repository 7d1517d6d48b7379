"""Streaming job that tracks error rates as predictions are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.predictions import error_rates, filter_valid_predictions
from scorewright.streaming.job import StreamJob
from scorewright.streaming.tables import TotalsTable


class HourlyErrors(StreamJob):
    """Aggregate errors per run over hourly tumbling windows of ``predicted_at``.

    There is no watermark, so late-arriving rows always update their window.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self._hours = TotalsTable(
            spark,
            f"{output}/hours",
            "run_id bigint, hour_start timestamp_ntz, n_judged bigint, n_wrong bigint",
            merges={"n_judged": F.sum, "n_wrong": F.sum},
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_predictions(batch_df).filter(
            F.col("predicted_at").isNotNull()
        )
        windowed_df = valid_df.withColumn(
            "hour_start", F.window("predicted_at", "1 hour").start
        )
        errors = error_rates(windowed_df, ["run_id", "hour_start"])
        self._hours.add(
            errors.select("run_id", "hour_start", "n_judged", "n_wrong"), batch_id
        )

    def rates(self) -> DataFrame:
        """Return the current ``n_judged``, ``n_wrong`` and ``error_rate`` per run and hour."""
        return self._hours.read().withColumn(
            "error_rate", F.col("n_wrong") / F.col("n_judged")
        )
