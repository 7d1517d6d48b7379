"""Immutable dataclasses for fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

LOGISTIC = "logistic"
WIDE = "wide"
NETWORK = "network"

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Model:
    """One row of a model table.

    A ``logistic`` or ``wide`` model has one weight per feature and no intercept. It predicts 1 for
    probabilities strictly above ``threshold``, and no class if that is ``None``. A wide model may
    list the ascending feature ``indices`` of its weights; they default to 1, 2, 3 and so on.

    A ``network`` lists its layer sizes in ``layers``, input first. Weights are flattened layer by
    layer: with ``a`` inputs and ``b`` outputs, the weight from input ``i`` to output ``j`` is at
    ``i * b + j``, and the ``b`` biases follow the layer's weights.
    """

    model_name: str
    kind: str
    weights: Sequence[float]
    layers: Sequence[int] | None = None
    threshold: float | None = None
    indices: Sequence[int] | None = None

    @property
    def width(self) -> int:
        """The number of input features."""
        if self.kind == NETWORK:
            return self.layers[0]
        return self.indices[-1] if self.indices else len(self.weights)

    def named_weights(self) -> dict[str, float]:
        """Return the weights keyed by report column name: ``w0``, ``w1`` and so on."""
        return dict(zip(weight_names(len(self.weights)), self.weights))


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its number of training examples. With no examples, all weights are 0."""

    model: Model
    n_fitted: int


def feature_names(n_features: int) -> list[str]:
    """Return the feature column names for dense examples."""
    return [f"f{i}" for i in range(n_features)]


def weight_names(n_features: int) -> list[str]:
    """Return the weight column names used in reports."""
    return [f"w{i}" for i in range(n_features)]


def weight_schema_ddl(n_features: int) -> str:
    """Return the DDL schema string for the weight columns."""
    return ", ".join(f"{name} double" for name in weight_names(n_features))


def count_network_weights(layers: Sequence[int]) -> int:
    """Return the number of weights, including biases, in a network with these layer sizes."""
    return sum((n_inputs + 1) * n_outputs for n_inputs, n_outputs in pairwise(layers))
