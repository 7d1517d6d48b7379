"""Streaming jobs that store incoming lines as raw text or as scored examples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scorewright.model import feature_names
from scorewright.operators.scoring import Models, score_logistic
from scorewright.sources.numeric import NUMERIC_WIDTH, parse_numeric
from scorewright.sources.screening import (
    REJECTS_SCHEMA,
    get_rejected_lines,
    get_valid_lines,
    clear_valid_line_text,
)
from scorewright.sources.text import number_lines
from scorewright.streaming.job import StreamJob
from scorewright.streaming.tables import BatchLog
from scorewright.workspace import cached, repartition_for_parallelism

log = logging.getLogger(__name__)


class LineIngestion(StreamJob):
    """Append the lines of each new file to ``output/lines``, exactly once."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self._lines = BatchLog(
            spark, f"{output}/lines", "path string, line_text string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._lines.add(batch_df.select("path", "line_text"), batch_id)

    def lines(self) -> DataFrame:
        """Return the ``path`` and ``line_text`` of every line ingested so far."""
        return self._lines.read()


class LineScorer(StreamJob):
    """Score incoming numeric lines into ``output/scores``; invalid lines go to ``output/rejected``.

    A model table is re-read for every micro-batch, so it must remain available while the job runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: Models,
        width: int = NUMERIC_WIDTH,
    ):
        super().__init__(output)
        self._models, self._width = models, width
        self._rejected = BatchLog(spark, f"{output}/rejected", REJECTS_SCHEMA)
        self._scores = BatchLog(
            spark,
            f"{output}/scores",
            "model_name string, line_id bigint, path string, line_no bigint, "
            "label double, score double, prediction double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        features = feature_names(self._width)
        lines = (
            repartition_for_parallelism(batch_df, "line_id")
            if "line_id" in batch_df.columns
            else number_lines(batch_df)
        )
        parsed_df = parse_numeric(lines.drop("modified_at", "arrived_at"), self._width)
        with cached(clear_valid_line_text(parsed_df)) as cached_df:
            scored_df = score_logistic(
                get_valid_lines(cached_df), features, self._models
            )
            self._scores.add(scored_df.drop("cutoff", *features), batch_id)
            n_rejected = get_rejected_lines(cached_df).count()
            if n_rejected:
                self._rejected.add(get_rejected_lines(cached_df), batch_id)
                log.info("Micro-batch %d: set %d bad lines aside", batch_id, n_rejected)

    def scores(self) -> DataFrame:
        """Return each model's score and prediction for every valid line processed so far."""
        return self._scores.read()

    def rejected(self) -> DataFrame:
        """Return the lines rejected so far, with their original text and rejection reason."""
        return self._rejected.read()
