"""Shared CLI helpers: command registration, source and output arguments, and common options."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from scorewright.sources.screening import BadInputError
from scorewright.workspace import scratch_released

CommandHandler = Callable[[SparkSession, Namespace], None]


class CommandRegistry:
    """Registry of an argument parser's subcommands."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(self, name: str, handler: CommandHandler) -> ArgumentParser:
        """Add a subcommand and return its parser. The ``handler`` docstring is the help text."""
        parser = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        parser.add_argument(
            "source", help="file or folder to read; *.parquet is read as a table"
        )
        parser.add_argument("output", help="folder below which results are written")
        return parser


def run_command(args: Namespace) -> None:
    """Run the parsed command and clean up its scratch data. Exit on invalid input."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("scorewright").setLevel(logging.INFO)
    try:
        with scratch_released():
            args.run(SparkSession.builder.appName("scorewright").getOrCreate(), args)
    except (BadInputError, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def add_line_options(parser: ArgumentParser) -> None:
    """Add the options for commands that parse text."""
    parser.add_argument("--pattern", help="read only files whose relative path matches")
    parser.add_argument("--strict", action="store_true", help="fail if any line is bad")


def add_width_option(parser: ArgumentParser, default: int | None) -> None:
    """Add the ``--width`` option, which sets the number of features."""
    parser.add_argument(
        "--width",
        type=int,
        default=default,
        help="number of features (default: %(default)s)",
    )


def add_export_option(parser: ArgumentParser) -> None:
    """Add the ``--part-files`` option for commands that export text."""
    parser.add_argument(
        "--part-files",
        action="store_true",
        help="write each export as many files, in parallel",
    )
