"""Streaming commands that watch a directory. Each resumes when restarted with the same output."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.cli.commands import CommandRegistry, CommandHandler, add_width_option
from scorewright.sources.models import filter_logistic_models, read_models
from scorewright.sources.numeric import NUMERIC_WIDTH
from scorewright.sources.tables import PREDICTIONS_SCHEMA
from scorewright.streaming import words
from scorewright.streaming.errors import HourlyErrors
from scorewright.streaming.job import StreamJob
from scorewright.streaming.lines import LineIngestion, LineScorer
from scorewright.streaming.sources import (
    MAX_FILES_PER_TRIGGER,
    get_or_create_start_time,
    read_line_stream,
    read_table_stream,
)


def register(registry: CommandRegistry) -> None:
    """Register the streaming commands."""
    for name, handler in (
        ("watch-words", _watch_words),
        ("watch-sizes", _watch_sizes),
        ("watch-totals", _watch_totals),
        ("watch-live", _watch_live),
        ("watch-lines", _watch_lines),
    ):
        _add_watch_command(registry, name, handler).add_argument(
            "--start",
            type=datetime.fromisoformat,
            help="ignore files written before this UTC time (default: the job's first run)",
        )
    scores_parser = _add_watch_command(registry, "watch-scores", _watch_scores)
    scores_parser.add_argument("--models", required=True, help="a saved model table")
    add_width_option(scores_parser, NUMERIC_WIDTH)
    _add_watch_command(registry, "watch-errors", _watch_errors)


def _add_watch_command(
    registry: CommandRegistry, name: str, run: CommandHandler
) -> ArgumentParser:
    parser = registry.add(name, run)
    parser.add_argument(
        "--interval", type=int, default=words.INTERVAL_SECONDS, help="seconds"
    )
    parser.add_argument(
        "--max-files",
        type=int,
        default=MAX_FILES_PER_TRIGGER,
        help="files per micro-batch",
    )
    parser.add_argument("--once", action="store_true", help="catch up, then stop")
    return parser


def _watch_words(spark: SparkSession, args: Namespace) -> None:
    """Count the words in new files per batch."""
    _run_stream(
        words.BatchWordCounts(spark, args.output, args.interval),
        _read_line_stream(spark, args),
        args,
    )


def _watch_sizes(spark: SparkSession, args: Namespace) -> None:
    """Record the file, line and word counts of each batch."""
    _run_stream(
        words.BatchSizes(spark, args.output, args.interval),
        _read_line_stream(spark, args),
        args,
    )


def _watch_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts across new files."""
    _run_stream(
        words.WordTotals(spark, args.output, args.interval),
        _read_line_stream(spark, args),
        args,
    )


def _watch_live(spark: SparkSession, args: Namespace) -> None:
    """Count the words in new files on each processing-time trigger."""
    _run_stream(
        words.LiveWordCounts(spark, args.output), _read_line_stream(spark, args), args
    )


def _watch_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest lines from new files."""
    _run_stream(LineIngestion(spark, args.output), _read_line_stream(spark, args), args)


def _watch_scores(spark: SparkSession, args: Namespace) -> None:
    """Score numeric files with saved logistic models as they arrive."""
    models = filter_logistic_models(read_models(spark, args.models), args.width)
    lines_df = read_line_stream(spark, args.source, max_files=args.max_files)
    _run_stream(LineScorer(spark, args.output, models, args.width), lines_df, args)


def _watch_errors(spark: SparkSession, args: Namespace) -> None:
    """Track error rates by hour as files are added to a prediction log."""
    predictions_df = read_table_stream(
        spark, args.source, PREDICTIONS_SCHEMA, args.max_files
    )
    _run_stream(HourlyErrors(spark, args.output), predictions_df, args)


def _read_line_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    start_time = args.start or get_or_create_start_time(spark, args.output)
    return read_line_stream(spark, args.source, start_time, args.max_files)


def _run_stream(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    job.start(stream_df, every=None if args.once else args.interval).awaitTermination()
