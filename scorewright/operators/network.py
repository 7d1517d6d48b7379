"""Feed-forward network training with MLlib, using sigmoid hidden layers and a softmax output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.vectors import dense_vector
from scorewright.model import (
    NETWORK,
    FitResult,
    Model,
    feature_names,
    count_network_weights,
)
from scorewright.workspace import prepare_for_repeated_scans, scratch_released

NETWORK_SEED = 1234


@dataclass(frozen=True)
class NetworkSettings:
    """Layer sizes (input layer first) and training hyperparameters for a network.

    ``tolerance`` is MLlib's ``tol``: L-BFGS stops before ``max_iterations`` once 20 iterations
    reduce the loss by less than this fraction of the initial loss, or the gradient falls below this
    fraction of the loss. MLlib's default of 1e-6 spends thousands of scans fitting noise.
    """

    layers: tuple[int, ...]
    max_iterations: int
    seed: int = NETWORK_SEED
    block_size: int = 128
    tolerance: float = 0.002

    def __post_init__(self) -> None:
        if len(self.layers) < 2 or min(self.layers) < 1 or self.layers[-1] < 2:
            raise ValueError(
                f"Layers need inputs and at least two classes, not {self.layers}"
            )
        if self.max_iterations < 1:
            raise ValueError("Training needs at least one iteration")

    @property
    def features(self) -> list[str]:
        """The input feature column names."""
        return feature_names(self.layers[0])

    @property
    def n_classes(self) -> int:
        """The size of the output layer."""
        return self.layers[-1]


# The layer sizes and iteration limits of the two standard networks.
TWO_CLASS_NETWORK = NetworkSettings(layers=(5, 20, 20, 2), max_iterations=10_000)
THREE_CLASS_NETWORK = NetworkSettings(layers=(4, 5, 4, 3), max_iterations=100)


@scratch_released()
def fit_network(examples: DataFrame, key: str, settings: NetworkSettings) -> FitResult:
    """Fit a network by minimising cross-entropy. ``label`` must be a zero-based class index.

    The estimator runs once on the full input, regardless of size. Features are centred and scaled
    for training because sigmoid units saturate on raw values. The returned weights apply to the
    original, unscaled features. The input is scanned twice, so cache it first if it is expensive
    to recompute.
    """
    n_examples = examples.count()
    if n_examples == 0:
        weights = np.zeros(count_network_weights(settings.layers))
    else:
        columns = ["label", *settings.features]
        train_df = prepare_for_repeated_scans(
            examples.select(key, *columns), key, n_examples * len(columns)
        )
        scaler = _FeatureScaler.of(train_df, settings.features)
        estimator = MultilayerPerceptronClassifier(
            layers=list(settings.layers),
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            blockSize=settings.block_size,
            seed=settings.seed,
        )
        scaled_weights = estimator.fit(scaler.vectors(train_df)).weights.toArray()
        weights = scaler.folded_into(scaled_weights, settings.layers)
    return FitResult(
        Model(NETWORK, NETWORK, weights.tolist(), list(settings.layers)), n_examples
    )


@dataclass(frozen=True)
class _FeatureScaler:
    """Robust scaler holding the centre and scale (``units``) of each feature."""

    features: Sequence[str]
    centres: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> _FeatureScaler:
        """Fit a scaler from quantiles rather than moments, so outliers cannot dominate the scale."""
        p20, median, p80 = np.array(
            df.approxQuantile(features, [0.2, 0.5, 0.8], 0.01)
        ).T
        return cls(features, median, np.where(p80 > p20, p80 / 2 - p20 / 2, 1.0))

    def vectors(self, df: DataFrame) -> DataFrame:
        """Return ``label`` and the scaled ``features`` vector in MLlib's input format."""
        params = zip(self.features, self.centres, self.units)
        scaled_cols = (
            F.expr(f"({name} - {centre}D) / {scale}D") for name, centre, scale in params
        )
        return df.select("label", dense_vector(scaled_cols).alias("features"))

    def folded_into(self, weights: np.ndarray, layers: Sequence[int]) -> np.ndarray:
        """Fold the scaling into the first layer so the weights apply to unscaled features."""
        n_in, n_out = layers[:2]
        input_weights, biases, later_layers = np.split(
            weights, [n_in * n_out, (n_in + 1) * n_out]
        )
        input_weights = input_weights.reshape(n_in, n_out) / self.units[:, None]
        return np.concatenate(
            [input_weights.ravel(), biases - self.centres @ input_weights, later_layers]
        )
