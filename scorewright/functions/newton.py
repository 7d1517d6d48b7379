"""Newton solver for logistic regression, based on aggregated loss, gradient and Hessian values.

The aggregates are a few dozen numbers per model, regardless of data size. They are computed by a
Spark aggregation, or by NumPy when a group fits in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

# A fit has converged once a step changes a typical margin by less than this. The remaining error
# after a Newton step is roughly the square of the step.
STEP_TOLERANCE = 1e-5
# Separable classes have no finite optimum, so stop when the mean loss falls below this.
NEGLIGIBLE_LOSS = 1e-7
# Steps within this relative tolerance count as repeated and are expanded by the growth factor.
STEP_SIMILARITY_TOLERANCE = 0.1
STEP_GROWTH_FACTOR = 4
# Relative differences below this are indistinguishable from rounding error in long sums.
ROUNDING_TOLERANCE = 1e-10


class LossAggregates(NamedTuple):
    """Sums over each model's examples, indexed by model on the first axis.

    ``slope`` is the negative gradient of the loss and ``curvature`` is its Hessian.
    """

    count: np.ndarray
    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


class FitResults(NamedTuple):
    """Per-model weights, example count, mean log loss and convergence flag."""

    weights: np.ndarray
    count: np.ndarray
    log_loss: np.ndarray
    converged: np.ndarray


def minimise_log_loss(
    aggregate_fn: Callable[[np.ndarray], LossAggregates],
    n_models: int,
    width: int,
    max_iterations: int,
) -> FitResults:
    """Fit several models at once with Newton's method, calling ``aggregate_fn`` once per step.

    A step that increases a model's loss is retried with backtracking. An outlier or a separating
    feature can cause hundreds of near-identical Newton steps, so a repeated step is expanded by a
    growing factor until it overshoots.

    Weights stay at 0 for models without examples and in directions where the examples do not vary.
    """
    weights = np.zeros((n_models, width))
    best = aggregate_fn(weights)
    safe_count = np.maximum(best.count, 1)
    feature_scale = 2 * np.sqrt(_hessian_diagonal(best.curvature) / safe_count[:, None])
    step = _newton_step(best)
    # Each model's next step size, and its last expansion factor in a run of repeated steps.
    step_size = np.ones(n_models)
    expansion = np.ones(n_models)

    def scaled_norm(delta: np.ndarray) -> np.ndarray:
        is_significant = np.abs(delta) > ROUNDING_TOLERANCE * np.abs(weights)
        return np.abs(delta * is_significant * feature_scale).max(axis=1)

    for _ in range(max_iterations):
        converged = scaled_norm(step) < STEP_TOLERANCE
        weights[converged] += step[converged]
        step[converged | (best.loss / safe_count < NEGLIGIBLE_LOSS)] = 0
        if not step.any():
            break
        update = step_size[:, None] * step
        trial = aggregate_fn(weights + update)
        next_step = _newton_step(trial)
        expanded = step_size > 1
        overshot = expanded & (
            scaled_norm(next_step * (next_step * update < 0)) > scaled_norm(step)
        )
        accepted = (trial.loss <= best.loss * (1 + ROUNDING_TOLERANCE)) & ~overshot
        weights[accepted] += update[accepted]

        repeated = (
            accepted
            & (step_size == 1)
            & (
                scaled_norm(next_step - step)
                < STEP_SIMILARITY_TOLERANCE * scaled_norm(step)
            )
        )
        expansion = np.select(
            [repeated, accepted & expanded],
            [expansion * STEP_GROWTH_FACTOR, expansion],
            1,
        )
        backtracked_size = step_size * _backtrack_fraction(best, trial, update)
        step_size = np.select(
            [repeated, accepted | expanded], [expansion, 1], backtracked_size
        )
        step[accepted] = next_step[accepted]
        for best_values, trial_values in zip(best, trial):
            best_values[accepted] = trial_values[accepted]
    return FitResults(
        weights, best.count, best.loss / safe_count, scaled_norm(step) < STEP_TOLERANCE
    )


def fit_arrays(
    features: np.ndarray, labels: np.ndarray, max_iterations: int
) -> FitResults:
    """Fit one model on in-memory arrays within a single task."""
    aggregate_fn = partial(_aggregate_arrays, features * (2 * labels - 1)[:, None])
    return minimise_log_loss(aggregate_fn, 1, features.shape[1], max_iterations)


def _aggregate_arrays(signed: np.ndarray, weights: np.ndarray) -> LossAggregates:
    """Compute one model's loss aggregates. ``signed`` holds the features, negated for class 0."""
    with np.errstate(over="ignore", invalid="ignore"):
        margin = signed @ weights[0]
        odds = np.exp(-np.abs(margin))
        error_prob = np.where(margin > 0, odds, 1) / (1 + odds)
        return LossAggregates(
            count=np.array([len(signed)]),
            loss=np.array([np.sum(np.log1p(odds) + np.maximum(-margin, 0))]),
            slope=np.array([error_prob @ signed]),
            curvature=np.array([(signed.T * (odds / (1 + odds) ** 2)) @ signed]),
        )


def _backtrack_fraction(
    start: LossAggregates, end: LossAggregates, update: np.ndarray
) -> np.ndarray:
    """Return the fraction of a rejected update where the loss tangents at its endpoints intersect.

    This is 0.5 for a quadratic loss, and falls just before the sharp increase in loss that an
    outlier causes.
    """
    with np.errstate(all="ignore"):
        descent_rate = (start.slope * update).sum(axis=1)
        ascent_rate = -(end.slope * update).sum(axis=1)
        intersection = (ascent_rate - (end.loss - start.loss)) / (
            ascent_rate + descent_rate
        )
    return np.where(intersection < 1, np.maximum(intersection, ROUNDING_TOLERANCE), 0.5)


def _hessian_diagonal(curvature: np.ndarray) -> np.ndarray:
    """Return the Hessian diagonal, zeroing overflowed entries to freeze their weights."""
    return np.nan_to_num(np.diagonal(curvature, axis1=1, axis2=2), posinf=0)


def _newton_step(aggregates: LossAggregates) -> np.ndarray:
    """Solve ``curvature @ step = slope``, normalizing to a unit diagonal for scale invariance."""
    scale = np.sqrt(_hessian_diagonal(aggregates.curvature))
    inv_scale = np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)
    scaled_hessian = (
        np.nan_to_num(aggregates.curvature)
        * inv_scale[:, :, None]
        * inv_scale[:, None, :]
    )
    inverse = np.linalg.pinv(scaled_hessian, rcond=1e-13, hermitian=True)
    return inv_scale * np.einsum(
        "mij,mj->mi", inverse, inv_scale * np.nan_to_num(aggregates.slope)
    )
