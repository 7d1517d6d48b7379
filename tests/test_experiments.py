"""Test holdout experiments against maximum-likelihood reference models."""

import math

import numpy as np

from scorewright.plans import experiments, inputs_sql
from tests.support import (
    extract_features_and_labels,
    assert_count_near,
    fit_reference_weights,
    error_rate,
    log_loss,
    compute_pairwise_auc,
    probability,
    run_sql,
    extract_weights,
)

TRAINABLE_POINTS_SQL = f"SELECT * FROM {inputs_sql.COMPLETE_POINTS} WHERE label IN (0, 1) ORDER BY point_id"


def test_holdout_scores_use_model_fitted_on_training_split_only(spark, tables):
    points = run_sql(tables, TRAINABLE_POINTS_SQL)
    features, labels = extract_features_and_labels(points)
    scored_pdf = (
        experiments.holdout_scores(spark, tables).orderBy("point_id").toPandas()
    )
    train_mask = (scored_pdf.side == "train").to_numpy()

    assert scored_pdf.point_id.tolist() == points["point_id"].to_pylist()
    assert abs(train_mask.sum() - 0.6 * len(labels)) <= 3 * math.sqrt(len(labels))
    expected = probability(
        features, fit_reference_weights(features[train_mask], labels[train_mask])
    )
    np.testing.assert_allclose(scored_pdf.score, expected, rtol=1e-7)
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


def test_learning_curve_approaches_minimum_loss(spark, tables):
    examples = extract_features_and_labels(
        run_sql(tables, f"SELECT * FROM {inputs_sql.NUMERIC_EXAMPLES}")
    )
    min_loss = log_loss(*examples, fit_reference_weights(*examples))
    rows = sorted(experiments.learning_curve(spark, tables).collect())

    assert [row.train_percent for row in rows] == [25, 50, 75, 100]
    for row in rows:
        assert rows[-1].n_fitted + row.n_test == row.n_examples == len(examples[1])
        assert_count_near(row.n_fitted, rows[-1].n_fitted * row.train_percent / 100)
        assert (
            log_loss(*examples, extract_weights(row)) - min_loss
            <= 0.0001 + 40 / row.n_fitted
        )
        overall_error_rate = error_rate(*examples, extract_weights(row))
        assert abs(overall_error_rate - row.error_rate) <= 2 / math.sqrt(row.n_test)


def test_repeated_holdout_fits_distinct_models_with_consistent_metrics(spark, tables):
    features, labels = extract_features_and_labels(
        run_sql(tables, TRAINABLE_POINTS_SQL)
    )
    min_loss = log_loss(features, labels, fit_reference_weights(features, labels))
    n_examples = len(labels)
    rows = sorted(experiments.repeated_holdout(spark, tables).collect())

    assert [row.repeat_no for row in rows] == [1, 2, 3, 4, 5]
    assert len({row.w0 for row in rows}) == 5
    for row in rows:
        weights = extract_weights(row)
        tolerance = 4 / math.sqrt(row.n_test)
        assert row.n_examples == n_examples and abs(
            row.n_test - 0.2 * n_examples
        ) <= 3 * math.sqrt(n_examples)
        assert (
            log_loss(features, labels, weights) - min_loss <= 0.0001 + 30 / n_examples
        )
        assert abs(error_rate(features, labels, weights) - row.error_rate) <= tolerance
        overall_auc = compute_pairwise_auc(probability(features, weights), labels)
        assert abs(overall_auc - row.area_under_roc) <= tolerance


def test_rebalancing_trades_false_negatives_for_false_positives(spark, tables):
    sql = f"SELECT * FROM {inputs_sql.dense_examples('imbalanced_lines', 5)} WHERE label IN (0, 1)"
    features, labels = extract_features_and_labels(run_sql(tables, sql))
    baseline, rebalanced = sorted(
        experiments.rebalancing_effect(spark, tables).collect()
    )

    assert rebalanced.fn < baseline.fn and rebalanced.fp > baseline.fp
    assert baseline.tp + baseline.fn == rebalanced.tp + rebalanced.fn
    assert baseline.fp + baseline.tn == rebalanced.fp + rebalanced.tn
    for row, negative_sample_rate in (
        (baseline, 1),
        (rebalanced, labels.sum() / (len(labels) - 2 * labels.sum())),
    ):
        sample_weights = np.where(labels == 1, 1, negative_sample_rate)
        min_loss = log_loss(
            features,
            labels,
            fit_reference_weights(features, labels, sample_weights),
            sample_weights,
        )
        assert_count_near(row.n_fitted, 0.8 * sample_weights.sum())
        excess_loss = (
            log_loss(features, labels, extract_weights(row), sample_weights) - min_loss
        )
        assert excess_loss <= 0.001 + 60 / row.n_fitted
        assert_count_near(
            row.tp, labels @ (probability(features, extract_weights(row)) > 0.5) / 5
        )


def test_mlp_outperforms_logistic_regression_on_same_split(spark, tables):
    sql = f"SELECT * FROM {inputs_sql.dense_examples('two_class_lines', 5)} WHERE label IN (0, 1)"
    examples = extract_features_and_labels(run_sql(tables, sql))
    logistic, mlp = sorted(
        experiments.compare_logistic_and_mlp(spark, tables).collect()
    )

    assert (logistic.model, mlp.model) == ("logistic", "network")
    assert logistic.n_test == mlp.n_test and logistic.n_examples == len(examples[1])
    tolerance = 3 / math.sqrt(logistic.n_test)
    assert (
        abs(
            1
            - error_rate(*examples, fit_reference_weights(*examples))
            - logistic.accuracy
        )
        <= tolerance
    )
    assert mlp.accuracy == mlp.n_correct / mlp.n_test >= 0.85
