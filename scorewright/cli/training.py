"""Commands that train a model, save it to ``output/model`` and print its metrics as JSON."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from scorewright.cli.commands import (
    CommandRegistry,
    add_export_option,
    add_line_options,
    add_width_option,
)
from scorewright.jobs import logistic
from scorewright.jobs.network import NETWORK_JOB_SETTINGS, select_network, train_network
from scorewright.jobs.saved_model import train_and_save
from scorewright.jobs.settings import JobSettings, JobReport
from scorewright.jobs.thresholds import tune_threshold
from scorewright.model import DEFAULT_THRESHOLD
from scorewright.operators.logistic import MAX_ITERATIONS
from scorewright.operators.logistic_sparse import MAX_FEATURES
from scorewright.operators.network import TWO_CLASS_NETWORK, NetworkSettings
from scorewright.sources.models import save_models
from scorewright.sources.numeric import NUMERIC_WIDTH
from scorewright.sources.ratings import RATING_WIDTH
from scorewright.sources.screening import BadInputError


def register(registry: CommandRegistry) -> None:
    """Register the training commands."""
    numeric_parser = registry.add("train-numeric", _train_numeric)
    _add_logistic_options(numeric_parser, logistic.DEFAULT_SETTINGS, NUMERIC_WIDTH)
    numeric_parser.add_argument(
        "--all-curves", action="store_true", help="export every curve"
    )

    ratings_parser = registry.add("train-ratings", _train_ratings)
    _add_logistic_options(ratings_parser, logistic.DEFAULT_SETTINGS, RATING_WIDTH)
    ratings_parser.add_argument(
        "--known-only", action="store_true", help="reject unknown tokens"
    )

    rare_class_parser = registry.add("train-rare-class", _train_rare_class)
    _add_logistic_options(
        rare_class_parser, logistic.RARE_CLASS_SETTINGS, logistic.RARE_CLASS_WIDTH
    )
    rare_class_parser.add_argument(
        "--keep-test-mix", action="store_true", help="do not thin the test side"
    )
    rare_class_parser.add_argument(
        "--even", action="store_true", help="thin down to classes of equal size"
    )

    wide_parser = registry.add("train-wide", _train_wide)
    _add_logistic_options(wide_parser, logistic.DEFAULT_SETTINGS, None)
    wide_parser.add_argument(
        "--penalty",
        type=float,
        default=logistic.WIDE_REG_PARAM,
        help="on the squared weights",
    )
    wide_parser.add_argument(
        "--max-features", type=int, default=MAX_FEATURES, help="fail beyond this"
    )

    threshold_parser = registry.add("tune-threshold", _tune_threshold)
    _add_logistic_options(
        threshold_parser, logistic.DEFAULT_SETTINGS, logistic.RARE_CLASS_WIDTH
    )

    for parser in (numeric_parser, rare_class_parser, wide_parser):
        add_export_option(parser)

    network_parser = registry.add("train-network", _train_network)
    _add_network_options(network_parser, default=TWO_CLASS_NETWORK.layers)
    selection_parser = registry.add("select-network", _select_network)
    _add_network_options(selection_parser, action="append", required=True)

    points_parser = registry.add("train-points", _train_points)
    add_width_option(points_parser, NUMERIC_WIDTH)
    points_parser.add_argument("--max-iterations", type=int, default=MAX_ITERATIONS)
    points_parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="answer 1 above this probability",
    )


def _add_job_options(
    parser: ArgumentParser, defaults: JobSettings, max_iterations: int
) -> None:
    add_line_options(parser)
    parser.add_argument("--train-fraction", type=float, default=defaults.train_fraction)
    parser.add_argument(
        "--seed", type=int, default=defaults.seed, help="seed of the split"
    )
    parser.add_argument("--max-iterations", type=int, default=max_iterations)
    parser.add_argument(
        "--sample-size", type=int, help="try out on about this many examples"
    )
    parser.set_defaults(part_files=False)


def _add_logistic_options(
    parser: ArgumentParser, defaults: JobSettings, width: int | None
) -> None:
    _add_job_options(parser, defaults, MAX_ITERATIONS)
    add_width_option(parser, width)


def _add_network_options(parser: ArgumentParser, **layers) -> None:
    _add_job_options(parser, NETWORK_JOB_SETTINGS, TWO_CLASS_NETWORK.max_iterations)
    parser.add_argument(
        "--layers", type=int, nargs="+", help="sizes, input layer first", **layers
    )
    parser.add_argument("--block-size", type=int, default=TWO_CLASS_NETWORK.block_size)
    parser.add_argument(
        "--tolerance",
        type=float,
        default=TWO_CLASS_NETWORK.tolerance,
        help="MLlib's convergence tolerance",
    )


def _train_numeric(spark: SparkSession, args: Namespace) -> None:
    """Train a logistic classifier on numeric CSV data."""
    _run_training_job(
        spark,
        args,
        logistic.train_numeric,
        **_logistic_options(args),
        all_curves=args.all_curves,
    )


def _train_ratings(spark: SparkSession, args: Namespace) -> None:
    """Train a logistic classifier on qualitative ratings."""
    _run_training_job(
        spark,
        args,
        logistic.train_ratings,
        **_logistic_options(args),
        known_only=args.known_only,
    )


def _train_rare_class(spark: SparkSession, args: Namespace) -> None:
    """Train a logistic classifier for a rare class on LIBSVM data."""
    downsampling_options = {"thin_test": not args.keep_test_mix, "even": args.even}
    _run_training_job(
        spark,
        args,
        logistic.train_rare_class,
        **_logistic_options(args),
        **downsampling_options,
    )


def _train_wide(spark: SparkSession, args: Namespace) -> None:
    """Train a logistic classifier on high-dimensional LIBSVM data."""
    wide_options = {"penalty": args.penalty, "max_features": args.max_features}
    _run_training_job(
        spark, args, logistic.train_wide, **_logistic_options(args), **wide_options
    )


def _tune_threshold(spark: SparkSession, args: Namespace) -> None:
    """Train a logistic classifier on LIBSVM data and tune its threshold to maximize F1."""
    _print_reports(
        [
            tune_threshold(
                spark,
                args.source,
                args.output,
                _job_settings(args),
                **_logistic_options(args),
            )
        ]
    )


def _train_network(spark: SparkSession, args: Namespace) -> None:
    """Train a neural network on LIBSVM data."""
    _run_training_job(
        spark, args, train_network, network=_network_settings(args, args.layers)
    )


def _select_network(spark: SparkSession, args: Namespace) -> None:
    """Train a network for each --layers option and select the best on the validation set."""
    candidates = [_network_settings(args, layers) for layers in args.layers]
    _print_reports(
        select_network(spark, args.source, args.output, candidates, _job_settings(args))
    )


def _train_points(spark: SparkSession, args: Namespace) -> None:
    """Fit a logistic model on a whole table of points and save it."""
    print(
        train_and_save(
            spark,
            args.source,
            args.output,
            threshold=args.threshold,
            **_logistic_options(args),
        )
    )


def _logistic_options(args: Namespace) -> dict[str, int]:
    return {"width": args.width, "max_iterations": args.max_iterations}


def _network_settings(args: Namespace, layers: Sequence[int]) -> NetworkSettings:
    return NetworkSettings(
        tuple(layers), args.max_iterations, args.seed, args.block_size, args.tolerance
    )


def _job_settings(args: Namespace) -> JobSettings:
    return JobSettings(
        train_fraction=args.train_fraction,
        seed=args.seed,
        pattern=args.pattern,
        strict=args.strict,
        single_file=not args.part_files,
        sample_size=args.sample_size,
    )


def _run_training_job(
    spark: SparkSession, args: Namespace, job: Callable[..., JobReport], **options
) -> None:
    report = job(
        spark, args.source, args.output, settings=_job_settings(args), **options
    )
    _print_reports([report])
    save_models(spark, [report.model], args.output)


def _print_reports(reports: Sequence[JobReport]) -> None:
    for report in reports:
        print(json.dumps(report.figures))
    if not reports[0].figures["n_train"]:
        raise BadInputError("There was nothing to train on, so no model was saved")
