"""Tests comparing logistic regression fits with MLlib and an independent solver."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.functions.vectors import dense_vector
from scorewright.model import feature_names
from scorewright.operators import logistic, logistic_groups
from scorewright.operators.logistic import (
    fit_coded,
    fit_logistic,
    fit_subsets,
    fit_vectors,
)
from scorewright.operators.logistic_groups import fit_by_group
from scorewright.operators.logistic_sparse import fit_sparse, fit_wide
from scorewright.plans import inputs_sql, training
from scorewright.sources.screening import BadInputError, get_valid_lines
from scorewright.sources.sparse import parse_sparse
from tests.support import (
    extract_features_and_labels,
    fit_reference_weights,
    make_examples_df,
    make_lines_df,
    log_loss,
    generate_logistic_examples,
    probability,
    run_sql,
    extract_weights,
)

TRAINABLE_POINTS_SQL = (
    f"SELECT * FROM {inputs_sql.COMPLETE_POINTS} WHERE label IN (0, 1)"
)


def fit_weights(spark, features, labels, fit_fn=fit_logistic):
    feature_cols = feature_names(features.shape[1])
    return np.array(
        fit_fn(make_examples_df(spark, features, labels), feature_cols).model.weights
    )


def test_newton_solver_matches_mllib(spark):
    features, labels = generate_logistic_examples(3000, [1.5, -2, 0.3])
    vector_col = dense_vector(feature_names(3)).alias("features")
    mllib_weights = fit_vectors(
        make_examples_df(spark, features, labels).select("label", vector_col), 100
    )
    np.testing.assert_allclose(
        fit_weights(spark, features, labels), mllib_weights, atol=1e-4
    )


def test_subsequent_fits_reuse_generated_code(spark):
    compilation_metric = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    fit_weights(spark, *generate_logistic_examples(300, [1, -1], seed=1))
    count_before = compilation_metric.getCount()
    fit_weights(spark, *generate_logistic_examples(300, [2, 1], seed=2))
    assert compilation_metric.getCount() == count_before


def test_warns_when_fit_does_not_converge(spark, caplog):
    examples_df = make_examples_df(spark, *generate_logistic_examples(300, [1, -1]))
    fit_logistic(examples_df, feature_names(2))
    assert not caplog.messages
    fit_logistic(examples_df, feature_names(2), max_iterations=1)
    assert caplog.messages == ["1 of 1 logistic fits ran out of iterations"]


def test_fit_is_invariant_to_feature_scale(spark):
    features, labels = generate_logistic_examples(2000, [1, -1, 0.5])
    scales = np.array([1e-9, 1, 1e12])
    weights = fit_weights(spark, features * scales, labels) * scales
    np.testing.assert_allclose(
        weights, fit_reference_weights(features, labels), rtol=1e-8
    )


def test_correctly_classified_outlier_does_not_shrink_weight(spark):
    features, labels = generate_logistic_examples(2000, [1, -1])
    expected = fit_reference_weights(features[1:], labels[1:])
    features[0], labels[0] = [1e9, 0], 1
    np.testing.assert_allclose(
        fit_weights(spark, features, labels), expected, rtol=1e-8
    )


def test_duplicate_features_share_weight_and_all_zero_features_get_zero_weight(spark):
    features, labels = generate_logistic_examples(1000, [1.0])
    [weight] = fit_reference_weights(features, labels)
    padded_features = np.hstack([features, features, 0 * features])
    expected = [weight / 2, weight / 2, 0]
    np.testing.assert_allclose(
        fit_weights(spark, padded_features, labels), expected, atol=1e-8
    )


def test_separable_classes_yield_finite_weights_and_near_zero_loss(spark):
    features, _ = generate_logistic_examples(200, [1, 1])
    labels = (features[:, 0] > features[:, 1]).astype(float)
    weights = fit_weights(spark, features, labels)
    assert np.isfinite(weights).all() and log_loss(features, labels, weights) < 1e-6


@pytest.mark.parametrize("fit", [fit_logistic, fit_coded])
def test_fits_dense_features_above_newton_width_limit(spark, fit):
    features, labels = generate_logistic_examples(
        2000, np.linspace(-1, 1, logistic.MAX_NEWTON_WIDTH + 1)
    )
    features[:50], labels[:50] = features[0], 1 - labels[0]
    expected = fit_reference_weights(features, labels)
    np.testing.assert_allclose(
        fit_weights(spark, features, labels, fit), expected, atol=1e-3
    )


def test_overlapping_subsets_are_fitted_independently(spark):
    features, labels = generate_logistic_examples(900, [1, -1])
    subsets = {
        "head": F.col("id") < 600,
        "tail": F.col("id") >= 300,
        "none": F.lit(False),
    }
    fits = fit_subsets(
        make_examples_df(spark, features, labels), feature_names(2), subsets
    )
    for name, row_slice in (("head", slice(600)), ("tail", slice(300, None))):
        assert fits[name].n_fitted == 600
        expected = fit_reference_weights(features[row_slice], labels[row_slice])
        np.testing.assert_allclose(fits[name].model.weights, expected)
    assert (fits["none"].n_fitted, fits["none"].model.weights) == (0, [0, 0])


def test_aggregating_duplicate_examples_does_not_change_weights(spark):
    features, labels = generate_logistic_examples(3000, [1, -1])
    codes = features.round()
    np.testing.assert_allclose(
        fit_weights(spark, codes, labels, fit_coded),
        fit_reference_weights(codes, labels),
    )


@pytest.mark.parametrize("max_task_rows", [10_000, 350, 0])
def test_single_task_and_distributed_group_fits_match_reference(
    spark, monkeypatch, max_task_rows
):
    monkeypatch.setattr(logistic_groups, "GROUPS_PER_WAVE", 3)
    features, labels = generate_logistic_examples(2500, [1, -1])
    group_sizes = {"hot": 1200, None: 500, "positives": 400, "Hot": 300, "": 100}
    group_keys = np.repeat(list(group_sizes), list(group_sizes.values()))
    labels[group_keys == "positives"] = 1
    features[group_keys == "Hot"] *= -3
    examples_df = make_examples_df(spark, features, labels, part=group_keys.tolist())
    fits = fit_by_group(
        examples_df, feature_names(2), "part", max_task_rows=max_task_rows
    ).collect()

    assert {row.part: row.n_pos + row.n_neg for row in fits} == group_sizes and len(
        fits
    ) == len(group_sizes)
    for row in fits:
        group_data = features[group_keys == row.part], labels[group_keys == row.part]
        if row.part == "positives":
            assert row.w0 is row.w1 is row.log_loss is None
        else:
            np.testing.assert_allclose(
                extract_weights(row, 2), fit_reference_weights(*group_data)
            )
            assert row.log_loss == pytest.approx(
                log_loss(*group_data, extract_weights(row, 2)), rel=1e-9
            )


@pytest.mark.parametrize("indices", [(1, 2, 7), (3, 2**30, 2**31 - 1)])
def test_sparse_fit_matches_dense_fit_at_any_index(spark, indices):
    features, labels = generate_logistic_examples(600, [1, -1, 0.5])
    features[::2, 1] = 0
    lines = [
        " ".join(
            [str(label), *(f"{index}:{value}" for index, value in zip(indices, row))]
        )
        for label, row in zip(labels, features)
    ]
    examples_df = get_valid_lines(
        parse_sparse(make_lines_df(spark, [*lines, "1", "0 5:0 2000000000:0"]))
    )
    fitted_indices, counts, weights = zip(
        *sorted(fit_sparse(examples_df, "line_id").collect())
    )
    assert (fitted_indices, counts) == (indices, (600, 300, 600))
    np.testing.assert_allclose(
        weights, fit_reference_weights(features, labels), atol=1e-3
    )


def test_max_features_counts_nonzero_features_and_raises_when_exceeded(spark):
    examples_df = get_valid_lines(
        parse_sparse(make_lines_df(spark, ["1 5:1 9:0", "0 70000000:2"]))
    )
    assert fit_wide(examples_df, "line_id", 3, max_features=2).model.indices == [
        5,
        70000000,
    ]
    with pytest.raises(BadInputError, match="use 2 features; the limit is 1"):
        fit_wide(examples_df, "line_id", max_features=1)


def test_l2_penalty_balances_total_loss_gradient(spark):
    features, labels = generate_logistic_examples(200, [2, -1])
    features *= [1, 0.1]
    lines = [f"{label} 1:{row[0]} 2:{row[1]}" for label, row in zip(labels, features)]
    examples_df = get_valid_lines(parse_sparse(make_lines_df(spark, lines)))
    weights = np.array(fit_wide(examples_df, "line_id", penalty=3.0).model.weights)
    gradient = (labels - probability(features, weights)) @ features
    np.testing.assert_allclose(gradient, 3 * weights, atol=0.01)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (training.logistic_fit, TRAINABLE_POINTS_SQL),
        (training.logistic_fit_ratings, f"SELECT * FROM {inputs_sql.RATING_EXAMPLES}"),
    ],
    ids=["points", "ratings"],
)
def test_full_table_fits_reach_maximum_likelihood(spark, tables, query, sql):
    weights = fit_reference_weights(*extract_features_and_labels(run_sql(tables, sql)))
    expected = dict(zip(feature_names(len(weights)), weights), intercept=0)
    assert dict(query(spark, tables).collect()) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("source", ["small_tables", "tables", "odd_tables"])
def test_per_dataset_fits_converge(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    points = run_sql(tables_dir, TRAINABLE_POINTS_SQL)
    datasets = np.array(points["dataset"].to_pylist())
    fits = training.logistic_fit_by_dataset(spark, tables_dir).collect()
    assert len(fits) == len(set(datasets))
    for row in fits:
        features, labels = extract_features_and_labels(
            points.filter(datasets == row.dataset)
        )
        assert (row.n_pos, row.n_neg) == (labels.sum(), (1 - labels).sum())
        assert (row.log_loss is None) == (row.n_pos * row.n_neg == 0)
        if row.log_loss is not None:
            gradient = (
                (labels - probability(features, extract_weights(row)))
                @ features
                / len(labels)
            )
            assert np.abs(gradient).max() < 1e-5
            assert row.log_loss == pytest.approx(
                log_loss(features, labels, extract_weights(row))
            )


@pytest.mark.parametrize(
    ("source", "bound"), [("tables", 0.4), ("odd_tables", math.log(2))]
)
def test_wide_fit_includes_all_nonzero_features(spark, request, source, bound):
    tables_dir = request.getfixturevalue(source)
    parsed_sql = inputs_sql.parsed_sparse("wide_lines")
    valid_sql = f"FROM {parsed_sql} WHERE status = 'good' AND label IN (0, 1)"
    entries_sql = f"SELECT unnest(indices) AS i, unnest(amounts) AS x {valid_sql}"
    feature_counts = run_sql(
        tables_dir,
        f"SELECT i, count(*) AS n FROM ({entries_sql}) WHERE x <> 0 GROUP BY i",
    )
    rows = training.logistic_fit_sparse(spark, tables_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        zip(*feature_counts.to_pydict().values())
    )

    weights = {row.feature_index: row.weight for row in rows}
    margins = [
        (2 * line["label"] - 1)
        * sum(weights.get(i, 0) * x for i, x in zip(line["indices"], line["amounts"]))
        for line in run_sql(
            tables_dir, f"SELECT label, indices, amounts {valid_sql}"
        ).to_pylist()
    ]
    assert np.logaddexp(0, -np.array(margins)).mean() < bound
