"""Queries that parse text lines into examples and report validation errors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.numbers import truncate
from scorewright.jobs.network import check_inputs
from scorewright.jobs.selection import preview_selection
from scorewright.model import feature_names
from scorewright.operators.inspection import file_sizes, first_rows, sparse_file_report
from scorewright.operators.network import THREE_CLASS_NETWORK, TWO_CLASS_NETWORK
from scorewright.plans import inputs
from scorewright.plans.jobs import SELECTED_FILES_GLOB
from scorewright.sources.numeric import NUMERIC_FEATURES, parse_numeric
from scorewright.sources.ratings import RATING_FEATURES, count_unknown_tokens
from scorewright.sources.screening import (
    is_rejected_line,
    quarantine,
    read_quarantine,
    require_no_rejects,
)
from scorewright.sources.sparse import entries, infer_width
from scorewright.sources.tables import SPARSE_WIDTHS, table_path
from scorewright.sources.text import scan_text
from scorewright.workspace import (
    materialize_as_parquet,
    new_temp_path,
    run_concurrently,
)

# ``SELECTED_FILES_GLOB`` restricted to the first directory.
FIRST_FOLDER_GLOB = "data1/{[5-9],1[0-5]}_[6-7]*_[2-4]*"
# The network that each sparse table is validated against.
NETWORK_BY_TABLE = {
    "two_class_lines": TWO_CLASS_NETWORK,
    "imbalanced_lines": TWO_CLASS_NETWORK,
    "three_class_lines": THREE_CLASS_NETWORK,
}


def scan_text_files(
    spark: SparkSession, sf_dir: str, source: str | None = None
) -> DataFrame:
    """Return file sizes for the ``source`` table or directory tree (default: the numeric files)."""
    return file_sizes(scan_text(spark, source or table_path(sf_dir, "numeric_lines")))


def scan_glob(spark: SparkSession, sf_dir: str, source: str | None = None) -> DataFrame:
    """Read files matching ``SELECTED_FILES_GLOB`` from ``source`` (default: the numeric files)."""
    matched = scan_text(
        spark, source or table_path(sf_dir, "numeric_lines"), SELECTED_FILES_GLOB
    )
    return matched.select("path", "line_text")


def preview_file_selection(
    spark: SparkSession,
    sf_dir: str,
    source: str | None = None,
    patterns: Sequence[str] = (SELECTED_FILES_GLOB, FIRST_FOLDER_GLOB),
) -> DataFrame:
    """Count the matching numeric files and their examples per glob pattern and directory."""
    return preview_selection(
        spark, source or table_path(sf_dir, "numeric_lines"), patterns
    )


def scan_numeric_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid numeric line into a label and five features, in reverse field order."""
    return inputs.numeric_examples(spark, sf_dir).select(
        "line_id", "label", *NUMERIC_FEATURES
    )


def scan_categorical_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid rating line into a label and six ordinal-encoded features."""
    return inputs.rating_examples(spark, sf_dir).select(
        "line_id", "label", *RATING_FEATURES
    )


def scan_libsvm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode valid wide lines into entries (null if label-only) and add the inferred width."""
    parsed = inputs.sparse_examples(spark, sf_dir, "wide_lines").drop("path", "line_no")
    examples = materialize_as_parquet(parsed, "wide-examples")
    width = F.lit(infer_width(examples))
    return examples.select(
        "line_id", F.inline_outer(entries()), "label", width.alias("width")
    )


def scan_libsvm_fixed_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid imbalanced line into five features and its raw and truncated labels."""
    features = feature_names(SPARSE_WIDTHS["imbalanced_lines"])
    return inputs.sparse_examples(spark, sf_dir, "imbalanced_lines").select(
        "line_id", "label", truncate("label").alias("label_class"), *features
    )


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten encoded rating examples, to check the input before training."""
    preview = first_rows(inputs.rating_examples(spark, sf_dir))
    return preview.select("place", "line_id", "label", *RATING_FEATURES)


def rejected_numeric_lines(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid numeric lines and list the reasons; ``strict`` raises if any exist."""
    output = new_temp_path(spark, "quarantine")
    quarantine(
        parse_numeric(inputs.lines(spark, sf_dir, "numeric_lines")), output, strict
    )
    return read_quarantine(spark, output).drop("line_text")


def validate_libsvm_files(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Report each sparse file's line counts by status, first invalid line and inferred width."""
    parsed = _all_sparse_lines(spark, sf_dir)
    if strict:
        require_no_rejects(parsed)
    return sparse_file_report(parsed, by=["source", "path"])


def check_network_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the actual width and incompatible line counts for each network training file."""

    def validate_table(table: str) -> DataFrame:
        report = check_inputs(
            spark, table_path(sf_dir, table), NETWORK_BY_TABLE[table].layers
        )
        return report.withColumn("source", F.lit(table))

    reports = run_concurrently(
        spark, (partial(validate_table, table) for table in NETWORK_BY_TABLE)
    )
    width_cols = ("file_width", "source_width", "width_check")
    return reduce(DataFrame.union, reports).select(
        "source", "path", "n_good", *width_cols, "n_too_wide", "n_bad_label"
    )


def rejected_sparse_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the location and rejection reason of each invalid line in the four sparse tables."""
    rejected = _all_sparse_lines(spark, sf_dir).filter(is_rejected_line())
    return rejected.select("source", "line_id", "path", "line_no", "reason")


def unknown_rating_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the unknown tokens in valid rating lines, which are silently encoded as zero."""
    return count_unknown_tokens(inputs.lines(spark, sf_dir, "rating_lines"))


def _all_sparse_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    common_cols = ["line_id", "path", "line_no", "line_text", "reason", "max_index"]
    tables = (
        inputs.parsed_sparse(spark, sf_dir, table).select(
            F.lit(table).alias("source"), *common_cols
        )
        for table in SPARSE_WIDTHS
    )
    return reduce(DataFrame.unionByName, tables)
