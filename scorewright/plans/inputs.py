"""Shared query inputs that load the standard tables as examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.logistic import filter_trainable
from scorewright.sources.numeric import NUMERIC_FEATURES, parse_numeric
from scorewright.sources.ratings import parse_ratings
from scorewright.sources.screening import get_valid_lines
from scorewright.sources.sparse import parse_fixed_width, parse_sparse, restrict_classes
from scorewright.sources.tables import SPARSE_WIDTHS, read_table, table_path
from scorewright.sources.text import read_lines


def lines(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a line table with the same reader used for directories of text files."""
    return read_lines(spark, table_path(sf_dir, table))


def numeric_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse ``numeric_lines`` and return the valid rows."""
    return get_valid_lines(parse_numeric(lines(spark, sf_dir, "numeric_lines")))


def rating_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse ``rating_lines`` and return the valid rows."""
    return get_valid_lines(parse_ratings(lines(spark, sf_dir, "rating_lines")))


def parsed_sparse(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Parse all sparse lines into feature columns if the table declares a width, else arrays."""
    raw_lines = lines(spark, sf_dir, table)
    width = SPARSE_WIDTHS[table]
    return (
        parse_sparse(raw_lines)
        if width is None
        else parse_fixed_width(raw_lines, width)
    )


def sparse_examples(
    spark: SparkSession, sf_dir: str, table: str, n_classes: int | None = None
) -> DataFrame:
    """Return a sparse table's valid rows; with ``n_classes``, labels must be class indices."""
    parsed = parsed_sparse(spark, sf_dir, table)
    return get_valid_lines(
        parsed if n_classes is None else restrict_classes(parsed, n_classes)
    )


def trainable_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``labelled_points`` rows with finite features and a label of exactly 0 or 1."""
    return filter_trainable(
        read_table(spark, sf_dir, "labelled_points"), NUMERIC_FEATURES
    )
