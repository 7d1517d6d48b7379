"""Filtering and quarantine of lines that fail to parse.

Parsers never raise on a malformed line. They add a ``reason`` column: null for a valid line,
``skipped`` for a blank or comment line if the format allows it, or an error code if invalid.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.sources.folders import escape_glob, write_result
from scorewright.sources.tables import LINES_SCHEMA
from scorewright.workspace import cached

SKIPPED = "skipped"
REJECTS_SCHEMA = f"{LINES_SCHEMA}, reason string"


class BadInputError(ValueError):
    """Raised when a job receives invalid input."""


@dataclass(frozen=True)
class LineCounts:
    """File and line counts for a load. Lines that are neither valid nor rejected were skipped."""

    n_files: int
    n_lines: int
    n_good: int
    n_bad: int


def is_valid_line() -> Column:
    """Return a predicate matching lines that parsed into a valid example."""
    return F.col("reason").isNull()


def is_rejected_line() -> Column:
    """Return a predicate matching lines with a parse error."""
    return F.col("reason") != SKIPPED


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines without the ``reason`` and ``line_text`` columns."""
    return parsed.filter(is_valid_line()).drop("reason", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, source location and rejection reason."""
    return parsed.filter(is_rejected_line()).select(
        "line_id", "path", "line_no", "line_text", "reason"
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on all but rejected lines to reduce the cache size."""
    return parsed.withColumn(
        "line_text", F.when(is_rejected_line(), F.col("line_text"))
    )


def require_no_rejects(parsed: DataFrame) -> None:
    """Raise ``BadInputError`` if any line was rejected, reporting the first one."""
    reject_details = F.struct("path", "line_no", "reason")
    n_rejected, first_reject = (
        get_rejected_lines(parsed).agg(F.count("*"), F.min(reject_details)).first()
    )
    if n_rejected:
        raise BadInputError(
            f"{n_rejected} bad lines, the first at {first_reject.path}:{first_reject.line_no} ({first_reject.reason})"
        )


def quarantine(parsed: DataFrame, output: str, strict: bool = False) -> None:
    """Write rejected lines to ``output/rejected``, then raise in strict mode if there are any."""
    # Rejected lines are few and spread across partitions. Rebalance to avoid a small file per task.
    write_result(get_rejected_lines(parsed).hint("rebalance"), f"{output}/rejected")
    if strict:
        require_no_rejects(read_quarantine(parsed.sparkSession, output))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the rejected lines written by ``quarantine``."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{escape_glob(output)}/rejected")


@contextmanager
def screened(
    parsed: DataFrame, output: str, strict: bool = False
) -> Iterator[tuple[DataFrame, LineCounts]]:
    """Cache lines to avoid reparsing, quarantine rejects, and yield valid examples and counts."""
    with cached(clear_valid_line_text(parsed)) as cached_df:
        quarantine(cached_df, output, strict)
        counts = cached_df.agg(
            F.count_distinct("path"),
            F.count("*"),
            F.count_if(is_valid_line()),
            F.count_if(is_rejected_line()),
        ).first()
        yield get_valid_lines(cached_df), LineCounts(*counts)
