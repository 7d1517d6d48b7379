"""Tests for the solver's update rule on data where plain Newton's method is slow or stalls."""

import numpy as np
import pytest

from scorewright.functions.newton import fit_arrays
from tests.support import fit_reference_weights, log_loss, generate_logistic_examples


@pytest.mark.parametrize("wild", [1e6, 1e12, 9.99e37, 1e100])
def test_correctly_classified_outlier_does_not_change_weights(wild):
    features, labels = generate_logistic_examples(500, [1, -1])
    expected = fit_reference_weights(features[1:], labels[1:])
    features[0, 0], labels[0] = wild, 1
    fits = fit_arrays(features, labels, max_iterations=30)
    assert fits.converged[0]
    np.testing.assert_allclose(fits.weights[0], expected, rtol=1e-8)


@pytest.mark.parametrize("wild", [1e12, 9.99e37, 1e100])
def test_misclassified_outlier_zeroes_only_its_feature_weight(wild):
    features, labels = generate_logistic_examples(500, [1, -1])
    [other_weight] = fit_reference_weights(features[1:, 1:], labels[1:])
    features[0, 0], labels[0] = wild, 0
    fits = fit_arrays(features, labels, max_iterations=100)
    assert fits.converged[0]
    np.testing.assert_allclose(fits.weights[0], [0, other_weight], atol=1e-8)


def test_converges_under_quasi_complete_separation():
    features, labels = generate_logistic_examples(500, [1, -1])
    is_separated = (labels == 1) & (np.arange(500) < 10)
    fits = fit_arrays(
        np.column_stack([features, is_separated]), labels, max_iterations=25
    )
    assert fits.converged[0] and np.isfinite(fits.weights).all()
    expected = fit_reference_weights(features[~is_separated], labels[~is_separated])
    np.testing.assert_allclose(fits.weights[0, :2], expected, rtol=1e-8)


@pytest.mark.parametrize("seed", range(10))
def test_reaches_local_minimum_on_heavy_tailed_features(seed):
    rng = np.random.default_rng(seed)
    features, labels = generate_logistic_examples(200, [1, -1, 0.5], seed)
    features *= rng.standard_cauchy(features.shape) ** 2
    fits = fit_arrays(features, labels, max_iterations=100)

    assert fits.log_loss[0] == pytest.approx(
        log_loss(features, labels, fits.weights[0])
    )
    perturbed_weights = fits.weights[0] * rng.normal(1, 0.01, (50, 3))
    assert (
        min(log_loss(features, labels, weights) for weights in perturbed_weights)
        >= fits.log_loss[0]
    )
