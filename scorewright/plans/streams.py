"""Queries that run a streaming job over all available data in a table and return its result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.sources.models import filter_logistic_models
from scorewright.sources.numeric import NUMERIC_WIDTH
from scorewright.sources.tables import PREDICTIONS_SCHEMA, read_table, table_path
from scorewright.streaming.errors import HourlyErrors
from scorewright.streaming.lines import LineIngestion, LineScorer
from scorewright.streaming.sources import read_line_stream, read_table_stream
from scorewright.streaming.words import BatchSizes, BatchWordCounts, WordTotals
from scorewright.workspace import new_temp_path

# Time (UTC) when monitoring of the inbox_lines source directory started.
INBOX_START = datetime(2025, 3, 3, 8)


def job_stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in new inbox files per 2-second micro-batch."""
    job = BatchWordCounts(spark, new_temp_path(spark, "word-counts"))
    job.catch_up(_read_inbox_stream(spark, sf_dir))
    return job.counts()


def stream_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest new inbox files exactly once and return their lines."""
    job = LineIngestion(spark, new_temp_path(spark, "intake"))
    job.catch_up(_read_inbox_stream(spark, sf_dir))
    return job.lines()


def stream_micro_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return file, line and word counts per 2-second micro-batch."""
    job = BatchSizes(spark, new_temp_path(spark, "batch-sizes"))
    job.catch_up(_read_inbox_stream(spark, sf_dir))
    return job.sizes()


def stream_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent words per 2-second micro-batch."""
    job = BatchWordCounts(spark, new_temp_path(spark, "top-words"), shown=0)
    job.catch_up(_read_inbox_stream(spark, sf_dir))
    return job.top_words(10)


def stream_word_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word's running total and the last micro-batch in which it occurred."""
    job = WordTotals(spark, new_temp_path(spark, "word-totals"))
    job.catch_up(_read_inbox_stream(spark, sf_dir))
    return job.totals()


def stream_score_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score valid numeric lines with each saved logistic model as files arrive."""
    models = filter_logistic_models(
        read_table(spark, sf_dir, "saved_models"), NUMERIC_WIDTH
    )
    job = LineScorer(spark, new_temp_path(spark, "stream-scores"), models)
    job.catch_up(read_line_stream(spark, table_path(sf_dir, "numeric_lines")))
    return job.scores().drop("path", "line_no")


def stream_error_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's error rate per clock hour, including late-arriving predictions."""
    job = HourlyErrors(spark, new_temp_path(spark, "hourly-errors"))
    job.catch_up(
        read_table_stream(
            spark, table_path(sf_dir, "prediction_log"), PREDICTIONS_SCHEMA
        )
    )
    return job.rates()


def _read_inbox_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_line_stream(spark, table_path(sf_dir, "inbox_lines"), INBOX_START)
