"""Tests for neural network training and inference."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from scorewright.functions.vectors import dense_vector
from scorewright.model import NETWORK, Model
from scorewright.operators.network import (
    THREE_CLASS_NETWORK,
    TWO_CLASS_NETWORK,
    NetworkSettings,
    fit_network,
)
from scorewright.operators.scoring import predict_network
from scorewright.plans import scoring, training
from scorewright.plans.inputs_sql import dense_examples
from scorewright.sources.models import load_model
from scorewright.sources.tables import table_path
from tests.support import (
    extract_features_and_labels,
    make_examples_df,
    compute_network_probabilities,
    run_sql,
)

RING_SETTINGS = NetworkSettings(layers=(2, 6, 2), max_iterations=100)


def generate_ring_examples(n_examples, seed):
    """Generate points in a square, labelled 1 outside a circle (not linearly separable)."""
    features = np.random.default_rng(seed).uniform(-2, 2, (n_examples, 2))
    return features, (np.hypot(*features.T) > 1.6).astype(float)


def accuracy(features, labels, layers, weights):
    return (
        compute_network_probabilities(features, layers, weights).argmax(axis=1)
        == labels
    ).mean()


@pytest.fixture
def trainer_calls(monkeypatch):
    """Record the row count, iteration limit and tolerance of each call to MLlib's trainer."""
    calls = []
    original_fit = MultilayerPerceptronClassifier.fit

    def record_and_fit(estimator, df):
        calls.append((df.count(), estimator.getMaxIter(), estimator.getTol()))
        return original_fit(estimator, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", record_and_fit)
    return calls


def test_forward_pass_matches_mllib(spark):
    examples_df = make_examples_df(spark, *generate_ring_examples(300, 0))
    vectors_df = examples_df.withColumn("features", dense_vector(["f0", "f1"]))
    mllib_model = MultilayerPerceptronClassifier(
        layers=[2, 4, 3, 2], maxIter=15, seed=1
    ).fit(vectors_df)
    model = Model("copy", NETWORK, mllib_model.weights.toArray().tolist(), [2, 4, 3, 2])

    expected = mllib_model.transform(vectors_df).orderBy("id").collect()
    actual = predict_network(examples_df, ["f0", "f1"], [model]).orderBy("id").collect()
    assert [row.prediction for row in actual] == [row.prediction for row in expected]
    np.testing.assert_allclose(
        [row.probabilities for row in actual],
        [row.probability for row in expected],
        rtol=1e-9,
    )


@pytest.mark.parametrize("count", [4000, 250_000])
def test_fit_calls_trainer_once_on_all_rows(spark, trainer_calls, count):
    fit = fit_network(
        make_examples_df(spark, *generate_ring_examples(count, 0)), "id", RING_SETTINGS
    )
    assert trainer_calls == [
        (count, RING_SETTINGS.max_iterations, RING_SETTINGS.tolerance)
    ]
    assert fit.n_fitted == count
    assert (
        accuracy(
            *generate_ring_examples(2000, 1), RING_SETTINGS.layers, fit.model.weights
        )
        > 0.95
    )


def test_fit_handles_unscaled_features_with_outlier(spark):
    def generate_unscaled_examples(n_examples, seed):
        features, labels = generate_ring_examples(n_examples, seed)
        return features * [1e4, 1e-3] + [5e5, 7], labels

    features, labels = generate_unscaled_examples(2000, 0)
    features[0, 0] = 1e15
    fit = fit_network(make_examples_df(spark, features, labels), "id", RING_SETTINGS)
    assert (
        accuracy(
            *generate_unscaled_examples(2000, 1),
            RING_SETTINGS.layers,
            fit.model.weights,
        )
        > 0.95
    )


def test_training_stops_early_on_random_labels(spark):
    features, _ = generate_ring_examples(2000, 0)
    examples_df = make_examples_df(
        spark, features, np.random.default_rng(9).integers(0, 2, 2000)
    )
    low_limit_fit, high_limit_fit = (
        fit_network(examples_df, "id", replace(RING_SETTINGS, max_iterations=limit))
        for limit in (200, 10_000)
    )
    assert high_limit_fit == low_limit_fit


def test_saved_networks_of_any_depth_are_evaluated(spark, odd_tables):
    rows = scoring.evaluate_saved_networks(spark, odd_tables).collect()
    results = {row.model_name: row for row in rows}
    assert set(results) == {
        "two",
        "two tied",
        "two shallow",
        "three",
        "three steep",
        "three flat",
    }
    for name, table in (
        ("two shallow", "two_class_lines"),
        ("three flat", "three_class_lines"),
    ):
        model = load_model(spark, table_path(odd_tables, "saved_models"), name)
        classes = tuple(range(model.layers[-1]))
        examples_sql = f"SELECT * FROM {dense_examples(table, model.width)} WHERE label IN {classes}"
        expected = accuracy(
            *extract_features_and_labels(run_sql(odd_tables, examples_sql)),
            model.layers,
            model.weights,
        )
        assert results[name].accuracy == pytest.approx(expected)


def test_rejects_invalid_layer_sizes(spark):
    with pytest.raises(ValueError, match="at least two classes"):
        NetworkSettings(layers=(4, 1), max_iterations=10)
    with pytest.raises(ValueError, match="takes 3 features, not 2"):
        two_feature_df = make_examples_df(spark, *generate_ring_examples(3, 0))
        predict_network(
            two_feature_df, ["f0", "f1"], [Model("wider", NETWORK, [0.0] * 8, [3, 2])]
        )


@pytest.mark.parametrize(
    ("query", "table", "layers", "n_weights", "bound"),
    [
        (
            training.mlp_fit_binary,
            "two_class_lines",
            TWO_CLASS_NETWORK.layers,
            582,
            0.85,
        ),
        (
            training.mlp_fit_multiclass,
            "three_class_lines",
            THREE_CLASS_NETWORK.layers,
            64,
            0.9,
        ),
    ],
)
def test_fitted_weights_meet_minimum_training_accuracy(
    spark, tables, query, table, layers, n_weights, bound
):
    weight_indices, weights = zip(*sorted(query(spark, tables).collect()))
    assert weight_indices == tuple(range(n_weights))
    classes = tuple(range(layers[-1]))
    examples_sql = (
        f"SELECT * FROM {dense_examples(table, layers[0])} WHERE label IN {classes}"
    )
    assert (
        accuracy(
            *extract_features_and_labels(run_sql(tables, examples_sql)), layers, weights
        )
        >= bound
    )
