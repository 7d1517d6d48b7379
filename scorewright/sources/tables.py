"""The standard Parquet tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_id bigint, path string, line_no bigint, line_text string"
STREAMING_LINES_SCHEMA = (
    f"{LINES_SCHEMA}, modified_at timestamp_ntz, arrived_at timestamp_ntz"
)
POINTS_SCHEMA = (
    "point_id bigint, dataset string, label double, "
    "f0 double, f1 double, f2 double, f3 double, f4 double"
)
SCORES_SCHEMA = "case_id bigint, cohort string, score double, label double"
PREDICTIONS_SCHEMA = "case_id bigint, run_id bigint, label double, prediction double, predicted_at timestamp_ntz"
MODELS_SCHEMA = (
    "model_name string, kind string, layers array<int>, weights array<double>, threshold double, "
    "indices array<int>"
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SCHEMAS = {
    "numeric_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "imbalanced_lines": LINES_SCHEMA,
    "two_class_lines": LINES_SCHEMA,
    "three_class_lines": LINES_SCHEMA,
    "wide_lines": LINES_SCHEMA,
    "inbox_lines": STREAMING_LINES_SCHEMA,
    "labelled_points": POINTS_SCHEMA,
    "case_scores": SCORES_SCHEMA,
    "prediction_log": PREDICTIONS_SCHEMA,
    "saved_models": MODELS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}

# Declared feature count for each table of sparse lines; None means no fixed width.
SPARSE_WIDTHS = {
    "imbalanced_lines": 5,
    "two_class_lines": 5,
    "three_class_lines": 4,
    "wide_lines": None,
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a single file or a directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether a path refers to Parquet data rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a standard table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
