"""Vectorized Arrow UDFs for model scoring, since Spark SQL has no linear algebra support.

Weights are captured in the UDF closures, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.model import Model


def sparse_margins(models: Sequence[Model]) -> Callable[[str, str], Column]:
    """Build a UDF that maps ``indices`` and ``values`` to one struct per linear model.

    Each struct contains ``margin``, the dot product of values and weights, and ``n_unknown``, the
    number of entries the model has no weight for. Those entries do not contribute to the margin.
    """
    padded_weights = [
        np.append(np.asarray(model.weights, dtype=float), 0) for model in models
    ]
    model_indices = [
        np.append(model.indices, 2**31) if model.indices else None for model in models
    ]
    scale = 2.0**512

    @F.arrow_udf("array<struct<margin: double, n_unknown: bigint>>")
    def margins(indices: pa.Array, values: pa.Array) -> pa.Array:
        n_rows = len(indices)
        row_ids = np.repeat(np.arange(n_rows), indices.value_lengths().to_numpy())
        flat_indices = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        dot_products = np.zeros((n_rows, len(padded_weights)))
        unknown_counts = np.zeros((n_rows, len(padded_weights)), dtype=np.int64)
        for model_idx, (weights, known_indices) in enumerate(
            zip(padded_weights, model_indices)
        ):
            positions = flat_indices - 1
            if known_indices is not None:
                positions = np.searchsorted(known_indices, flat_indices)
                positions[known_indices[positions] != flat_indices] = len(known_indices)
            entry_weights = weights.take(positions, mode="clip")
            with np.errstate(over="ignore"):
                raw_sums = np.bincount(row_ids, entry_weights * flat_values, n_rows)
                # Terms overflowing to both +inf and -inf sum to NaN; rescale those rows instead.
                rescaled_sums = (
                    np.bincount(row_ids, entry_weights * (flat_values / scale), n_rows)
                    * scale
                )
            dot_products[:, model_idx] = np.where(
                np.isnan(raw_sums), rescaled_sums, raw_sums
            )
            unknown_counts[:, model_idx] = np.bincount(
                row_ids[positions >= len(weights) - 1], minlength=n_rows
            )
        fields = {"margin": dot_products.ravel(), "n_unknown": unknown_counts.ravel()}
        results = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * len(padded_weights), results
        )

    return margins


def class_probabilities(models: Sequence[Model]) -> Callable[..., Column]:
    """Build a UDF that maps feature columns to each network's class probabilities."""
    networks = [_layer_matrices(model) for model in models]
    class_counts = [model.layers[-1] for model in models]

    def forward(activations: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        for layer in layers[:-1]:
            activations = 0.5 + 0.5 * np.tanh(
                (activations @ layer[:-1] + layer[-1]) / 2
            )
        logits = activations @ layers[-1][:-1] + layers[-1][-1]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @F.arrow_udf("array<array<double>>")
    def probabilities(*columns: pa.Array) -> pa.Array:
        inputs = np.clip(np.column_stack(columns), -1e300, 1e300)
        n_rows = len(inputs)
        stacked_probs = np.hstack(
            [inputs[:, :0], *(forward(inputs, layers) for layers in networks)]
        )
        offsets = np.cumsum([0, *class_counts * n_rows])
        network_probs = pa.ListArray.from_arrays(offsets, stacked_probs.ravel())
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * len(networks), network_probs
        )

    return probabilities


def _layer_matrices(model: Model) -> list[np.ndarray]:
    """Return one weight matrix per layer, with a row per input and a final bias row."""
    shapes = [
        (n_inputs + 1, n_outputs) for n_inputs, n_outputs in pairwise(model.layers)
    ]
    end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])
    layer_weights = np.split(np.asarray(model.weights, dtype=float), end_offsets[:-1])
    return [weights.reshape(shape) for weights, shape in zip(layer_weights, shapes)]
