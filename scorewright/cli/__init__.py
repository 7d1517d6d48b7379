"""Command-line interface with one subcommand per job, each taking paths and settings."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from scorewright.cli import tables, training, watching
from scorewright.cli.commands import CommandRegistry, run_command


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the session configured by ``spark-submit``, or on a local session."""
    parser = ArgumentParser(prog="scorewright", description=__doc__)
    registry = CommandRegistry(parser)
    for module in (training, tables, watching):
        module.register(registry)
    run_command(parser.parse_args(argv))
