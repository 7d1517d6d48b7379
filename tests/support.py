"""Shared test helpers and independent reference implementations using DuckDB and NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from scorewright.model import feature_names
from scorewright.sources.tables import LINES_SCHEMA, SCHEMAS, table_path
from scorewright.workspace import create_local_df


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the standard tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(tables_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples."""
    names = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(spark, (dict(zip(names, row)) for row in rows), schema)


def make_lines_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Create a DataFrame representing the lines of a single file, with sequential IDs."""
    rows = (
        (line_no, "a.txt", line_no, text) for line_no, text in enumerate(texts, start=1)
    )
    return make_df(spark, rows, LINES_SCHEMA)


def make_examples_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, **extra_columns
) -> DataFrame:
    """Create a DataFrame of dense examples with an ``id`` column and any extra columns."""
    feature_columns = dict(
        zip(feature_names(features.shape[1]), features.T.astype(float))
    )
    base_columns = {"id": np.arange(len(labels)), "label": labels.astype(float)}
    return spark.createDataFrame(
        pa.table(base_columns | feature_columns | extra_columns)
    )


def generate_logistic_examples(
    n_examples: int, weights: Sequence[float], seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random features and sample their labels from a logistic model."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_examples, len(weights)))
    return features, (rng.random(n_examples) < probability(features, weights)).astype(
        float
    )


def extract_features_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (from ``features`` or ``f0``, ``f1``, ...) and the labels."""
    if "features" in table.column_names:
        features = np.array(table["features"].to_pylist())
    else:
        names = [name for name in feature_names(9) if name in table.column_names]
        features = np.column_stack([table[name] for name in names])
    return features, table["label"].to_numpy()


def extract_weights(row: Row, n_features: int = 5) -> np.ndarray:
    """Return the weight columns of a report row as an array."""
    return np.array([row[f"w{i}"] for i in range(n_features)])


def probability(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -features @ np.asarray(weights)))


def log_loss(features, labels, weights, sample_weights=None) -> float:
    margins = (2 * labels - 1) * (features @ np.asarray(weights))
    return np.average(np.logaddexp(0, -margins), weights=sample_weights)


def fit_reference_weights(features, labels, sample_weights=None) -> np.ndarray:
    """Fit maximum-likelihood logistic regression weights using a fixed Hessian bound."""
    sample_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    inverse_hessian_bound = 4 * np.linalg.pinv((features.T * sample_weights) @ features)
    weights = np.zeros(features.shape[1])
    for _ in range(3000):
        step = inverse_hessian_bound @ (
            (sample_weights * (labels - probability(features, weights))) @ features
        )
        weights += step
        if np.abs(step).max() < 1e-13:
            break
    return weights


def error_rate(features, labels, weights, sample_weights=None) -> float:
    return np.average(
        (probability(features, weights) > 0.5) != labels, weights=sample_weights
    )


def compute_pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs (ties count 0.5)."""
    negatives = np.sort(scores[labels <= 0.5])
    positives = scores[labels > 0.5]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def compute_network_probabilities(
    features: np.ndarray, layers: Sequence[int], weights
) -> np.ndarray:
    """Compute class probabilities with a naive forward pass that loops over individual weights."""
    weight_iter, activations = iter(weights), features
    for n_inputs, n_outputs in zip(layers, layers[1:]):
        logits = np.zeros((len(features), n_outputs))
        for input_index in range(n_inputs):
            for output_index in range(n_outputs):
                logits[:, output_index] += activations[:, input_index] * next(
                    weight_iter
                )
        logits += [next(weight_iter) for _ in range(n_outputs)]
        activations = np.exp(-np.logaddexp(0, -logits))
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def assert_count_near(count: int, expected: float) -> None:
    """Assert that a count of independent draws is within about six standard deviations of its mean."""
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 3


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write each text verbatim to its relative path and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def part_files(export_dir: Path) -> list[Path]:
    """Return the part files of an export, sorted by name."""
    return sorted(export_dir.glob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
