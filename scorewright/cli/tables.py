"""Commands that score, evaluate, convert or validate stored data."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from scorewright.cli.commands import (
    CommandRegistry,
    add_export_option,
    add_line_options,
    add_width_option,
)
from scorewright.jobs.conversion import convert_numeric_to_sparse
from scorewright.jobs.evaluation import evaluate_scores
from scorewright.jobs.network import check_inputs
from scorewright.jobs.saved_model import LINE_PARSERS, score_from_saved, score_lines
from scorewright.jobs.selection import preview_selection
from scorewright.model import DEFAULT_THRESHOLD
from scorewright.operators.curves import DEFAULT_BETA
from scorewright.operators.inspection import file_sizes, sparse_file_report
from scorewright.plans.catalog import discover_queries
from scorewright.sources.folders import write_result
from scorewright.sources.models import load_model
from scorewright.sources.numeric import NUMERIC_WIDTH
from scorewright.sources.screening import require_no_rejects
from scorewright.sources.sparse import parse_sparse
from scorewright.sources.text import read_lines, scan_text


def register(registry: CommandRegistry) -> None:
    """Register the commands that operate on stored data."""
    points_parser = registry.add("score-points", _score_points)
    points_parser.add_argument("--models", required=True, help="a saved model table")
    add_width_option(points_parser, NUMERIC_WIDTH)

    lines_parser = registry.add("score-lines", _score_lines)
    lines_parser.add_argument("--models", required=True, help="a saved model table")
    lines_parser.add_argument(
        "--model-name", help="which model to use, if the table has several"
    )
    lines_parser.add_argument("--format", required=True, choices=LINE_PARSERS)
    lines_parser.add_argument(
        "--log", action="store_true", help="append the predictions to a text log"
    )
    add_line_options(lines_parser)

    evaluate_parser = registry.add("evaluate", _evaluate)
    evaluate_parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="cut-off for the error rate",
    )
    evaluate_parser.add_argument(
        "--beta", type=float, default=DEFAULT_BETA, help="for the fbeta curve"
    )
    add_export_option(evaluate_parser)

    convert_parser = registry.add("convert", _convert)
    add_line_options(convert_parser)
    add_width_option(convert_parser, NUMERIC_WIDTH)

    validate_parser = registry.add("validate", _validate)
    add_line_options(validate_parser)
    add_width_option(validate_parser, None)

    add_line_options(registry.add("file-sizes", _file_sizes))

    preview_parser = registry.add("preview-files", _preview_files)
    preview_parser.add_argument(
        "--pattern", action="append", required=True, help="may be repeated"
    )
    add_width_option(preview_parser, NUMERIC_WIDTH)

    check_parser = registry.add("check-network", _check_network)
    check_parser.add_argument(
        "--layers", type=int, nargs="+", required=True, help="input layer first"
    )
    check_parser.add_argument(
        "--pattern", help="read only files whose relative path matches"
    )

    query_parser = registry.add("query", _query)
    query_parser.add_argument(
        "--name",
        required=True,
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="%(choices)s",
    )


def _score_points(spark: SparkSession, args: Namespace) -> None:
    """Score a table of points with saved logistic models."""
    _write_result(
        score_from_saved(spark, args.source, args.models, args.width),
        args.output,
        "scores",
    )


def _score_lines(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model of any kind to text files."""
    model = load_model(spark, args.models, args.model_name)
    options = {"pattern": args.pattern, "strict": args.strict, "keep_log": args.log}
    line_counts = score_lines(
        spark, args.source, args.output, model, args.format, **options
    )
    print(json.dumps(asdict(line_counts)))


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Compute evaluation metrics for a table of scores and labels, and export all curves."""
    options = {
        "cutoff": args.threshold,
        "beta": args.beta,
        "single_file": not args.part_files,
    }
    summary = evaluate_scores(spark.read.parquet(args.source), args.output, **options)
    print(json.dumps(summary.asDict()))


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert numeric CSV files to sparse LIBSVM format."""
    line_counts = convert_numeric_to_sparse(
        spark, args.source, args.output, args.width, args.pattern, args.strict
    )
    print(json.dumps(asdict(line_counts)))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Report whether each LIBSVM file is valid and how many features it has."""
    parsed_df = parse_sparse(
        read_lines(spark, args.source, args.pattern, args.strict), args.width
    )
    _write_result(sparse_file_report(parsed_df), args.output, "validation")
    if args.strict:
        require_no_rejects(parsed_df)


def _file_sizes(spark: SparkSession, args: Namespace) -> None:
    """Count the lines and characters of each text file."""
    lines_df = scan_text(spark, args.source, args.pattern, args.strict)
    _write_result(file_sizes(lines_df), args.output, "sizes")


def _preview_files(spark: SparkSession, args: Namespace) -> None:
    """Count the numeric files and examples matched by each pattern, per directory."""
    preview_df = preview_selection(spark, args.source, args.pattern, args.width)
    _write_result(preview_df, args.output, "selection")


def _check_network(spark: SparkSession, args: Namespace) -> None:
    """Report whether each LIBSVM file's feature count and labels are compatible with a network."""
    _write_result(
        check_inputs(spark, args.source, args.layers, args.pattern), args.output, "fit"
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory containing the standard tables."""
    _write_result(
        discover_queries()[args.name](spark, args.source), args.output, args.name
    )


def _write_result(result: DataFrame, output: str, name: str) -> None:
    write_result(result, f"{output}/{name}")
    print(f"{output}/{name}")
