"""End-to-end tests for batch job reports and output files."""

import logging
import math
from dataclasses import replace

import numpy as np
import pytest

from scorewright.jobs.logistic import (
    RARE_CLASS_CURVES,
    RARE_CLASS_SETTINGS,
    train_numeric,
    train_rare_class,
    train_ratings,
    train_wide,
)
from scorewright.jobs.network import train_network
from scorewright.jobs.settings import JobSettings
from scorewright.operators import sampling
from scorewright.operators.network import NetworkSettings
from scorewright.operators.scoring import apply_model
from scorewright.plans import inputs_sql, jobs
from scorewright.sources import exports
from scorewright.sources.models import load_model, save_models
from scorewright.sources.screening import (
    BadInputError,
    get_valid_lines,
    read_quarantine,
)
from scorewright.sources.sparse import parse_sparse
from scorewright.sources.tables import table_path
from scorewright.sources.text import read_lines
from tests.support import (
    extract_features_and_labels,
    assert_count_near,
    fit_reference_weights,
    error_rate,
    make_lines_df,
    log_loss,
    generate_logistic_examples,
    compute_pairwise_auc,
    part_files,
    probability,
    run_sql,
    extract_weights,
    write_files,
)

PATH_FILTER_SQL = (
    "regexp_full_match(path, '[^/]*/([5-9]|1[0-5])_[6-7][^/]*_[2-4][^/]*')"
)


def format_numeric_lines(features, labels):
    lines = (
        ",".join(map(str, [*row[::-1], int(label)]))
        for row, label in zip(features, labels)
    )
    return "\n".join(lines) + "\n"


def read_exported_columns(spark, export, output_dir):
    """Return the two columns of a single-file export, preserving line order."""
    assert len(part_files(output_dir / export.folder)) == 1
    return np.array(export.read(spark, str(output_dir)).collect()).T


def compute_trapezoidal_area(x, y):
    return np.diff(x) @ (y[1:] + y[:-1]) / 2


@pytest.mark.parametrize(
    ("query", "table", "examples", "condition"),
    [
        (
            jobs.job_numeric_logistic,
            "numeric_lines",
            inputs_sql.NUMERIC_EXAMPLES,
            "true",
        ),
        (
            jobs.job_selected_files_logistic,
            "numeric_lines",
            inputs_sql.NUMERIC_EXAMPLES,
            PATH_FILTER_SQL,
        ),
        (
            jobs.job_categorical_logistic,
            "rating_lines",
            inputs_sql.RATING_EXAMPLES,
            "true",
        ),
    ],
    ids=["numeric", "selected", "ratings"],
)
def test_logistic_reports_are_consistent_with_full_dataset(
    spark, tables, query, table, examples, condition
):
    features, labels = extract_features_and_labels(
        run_sql(tables, f"SELECT * FROM {examples} WHERE {condition}")
    )
    paths = run_sql(tables, f"SELECT path FROM {table} WHERE {condition}")["path"]
    [report] = query(spark, tables).collect()
    n_examples = len(labels)
    weights = extract_weights(report, features.shape[1])
    tolerance = 2 / math.sqrt(report.n_test)

    assert (report.n_lines, report.n_bad) == (len(paths), len(paths) - n_examples)
    assert report.n_train + report.n_test == n_examples
    assert abs(report.n_train - 0.6 * n_examples) <= 3 * math.sqrt(n_examples)
    min_loss = log_loss(features, labels, fit_reference_weights(features, labels))
    assert log_loss(features, labels, weights) - min_loss <= 0.0001 + 30 / n_examples
    assert abs(error_rate(features, labels, weights) - report.error_rate) <= tolerance
    if "area_under_roc" in report:
        overall_auc = compute_pairwise_auc(probability(features, weights), labels)
        assert abs(overall_auc - report.area_under_roc) <= tolerance
    if "n_files" in report:
        assert report.n_files == len(paths.unique())


def test_exported_curves_match_reported_auc(spark, tmp_path):
    text = format_numeric_lines(*generate_logistic_examples(400, [1, -1, 0.5, 0, 2]))
    files = {"a/1.txt": text + "a header\n", "b/2.txt": text, "unwanted.txt": "junk\n"}
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    write_files(output_dir, {"ROC/part-left-over": "FPR: 0.5, TPR: 0.5\n"})
    report = train_numeric(
        spark, input_dir, str(output_dir), JobSettings(pattern="*/*"), all_curves=True
    )

    metrics = report.figures
    assert (metrics["n_files"], metrics["n_lines"], metrics["n_bad"]) == (2, 801, 1)
    assert read_quarantine(spark, str(output_dir)).first()[1:4] == (
        "a/1.txt",
        401,
        "a header",
    )
    fpr, tpr = read_exported_columns(spark, exports.READABLE_ROC, output_dir)
    recall, precision = read_exported_columns(
        spark, exports.PRECISION_RECALL, output_dir
    )
    assert compute_trapezoidal_area(fpr, tpr) == pytest.approx(
        metrics["area_under_roc"]
    )
    assert compute_trapezoidal_area(recall, precision) == pytest.approx(
        metrics["area_under_pr"]
    )
    for export in exports.BY_THRESHOLD:
        thresholds, _ = read_exported_columns(spark, export, output_dir)
        assert len(thresholds) == len(fpr) - 2 and (np.diff(thresholds) < 0).all()


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    features, labels = generate_logistic_examples(300, [1, -1, 0.5, 0, 2])
    input_dir = write_files(
        tmp_path / "in", {"a.txt": format_numeric_lines(features, labels)}
    )
    _, test_df = sampling.sides(sampling.split(read_lines(spark, input_dir), "line_id"))
    test_indices = [row.line_no - 1 for row in test_df.collect()]
    labels[test_indices] = 1 - labels[test_indices]
    flipped_dir = write_files(
        tmp_path / "flipped", {"a.txt": format_numeric_lines(features, labels)}
    )

    output_dir = str(tmp_path / "out")
    original, flipped = (
        train_numeric(spark, path, output_dir) for path in (input_dir, flipped_dir)
    )
    assert original.model.weights == pytest.approx(flipped.model.weights, rel=1e-12)
    assert original.figures["error_rate"] == pytest.approx(
        1 - flipped.figures["error_rate"]
    )


def test_ratings_job_logs_first_ten_examples(spark, tmp_path, caplog):
    text = "P,A\n" + "P,A,N,N,A,P,NB\nN,N,A,P,A,N,B\n" * 20
    input_dir = write_files(tmp_path / "in", {"a.txt": text})
    with caplog.at_level(logging.INFO, "scorewright"):
        report = train_ratings(spark, input_dir, str(tmp_path / "out"))
    logged_locations = [message.split()[0] for message in caplog.messages]
    assert logged_locations == [f"a.txt:{line_no}" for line_no in range(2, 12)]
    assert (report.figures["n_bad"], report.figures["error_rate"]) == (1, 0)


def test_rare_class_report_is_consistent_with_full_dataset(spark, tables):
    valid_sql = inputs_sql.dense_examples("imbalanced_lines", 5)
    features, labels = extract_features_and_labels(
        run_sql(tables, f"SELECT * FROM {valid_sql} WHERE label IN (0, 1)")
    )
    sample_weights = np.where(
        labels == 1, 1, labels.sum() / (len(labels) - 2 * labels.sum())
    )
    [report] = jobs.job_rebalanced_logistic(spark, tables).collect()

    assert report.n_good == run_sql(tables, f"SELECT 1 FROM {valid_sql}").num_rows
    assert_count_near(report.train_pos, 0.8 * labels.sum())
    assert_count_near(report.train_neg, 0.8 * sample_weights @ (1 - labels))
    min_loss = log_loss(
        features,
        labels,
        fit_reference_weights(features, labels, sample_weights),
        sample_weights,
    )
    excess_loss = (
        log_loss(features, labels, extract_weights(report), sample_weights) - min_loss
    )
    assert excess_loss <= 0.001 + 30 / report.train_pos and report.intercept == 0
    overall_error_rate = error_rate(
        features, labels, extract_weights(report), sample_weights
    )
    assert abs(overall_error_rate - report.error_rate) <= 0.01 + 2 / math.sqrt(
        report.test_pos
    )


def test_unseeded_run_uses_same_sample_for_all_outputs(spark, small_tables, tmp_path):
    input_path = table_path(small_tables, "imbalanced_lines")
    metrics = train_rare_class(spark, input_path, str(tmp_path)).figures
    labels, predictions = read_exported_columns(spark, exports.PREDICTIONS, tmp_path)
    assert (labels.sum(), len(labels)) == (metrics["test_pos"], metrics["n_test"])
    assert (labels != predictions).mean() == pytest.approx(metrics["error_rate"])
    assert compute_trapezoidal_area(
        *read_exported_columns(spark, exports.ROC, tmp_path)
    ) == pytest.approx(metrics["area_under_roc"])
    (thresholds, f1), (_, precision), (_, recall) = (
        read_exported_columns(spark, export, tmp_path)
        for export in (exports.F1, exports.PRECISION, exports.RECALL)
    )
    np.testing.assert_allclose(f1 * (precision + recall), 2 * precision * recall)
    assert recall[thresholds > 0.5][-1] == pytest.approx(
        labels @ predictions / labels.sum()
    )

    seeded_settings = replace(RARE_CLASS_SETTINGS, seed=metrics["seed"])
    full_test_metrics = train_rare_class(
        spark, input_path, str(tmp_path), seeded_settings, thin_test=False
    ).figures
    assert full_test_metrics["w0"] == pytest.approx(metrics["w0"])
    assert full_test_metrics["test_pos"] == metrics["test_pos"]
    assert full_test_metrics["test_neg"] > metrics["test_neg"]


@pytest.mark.parametrize(
    ("query", "table", "width", "classes", "bound"),
    [
        (jobs.job_mlp_binary, "two_class_lines", 5, (0, 1), 0.85),
        (jobs.job_mlp_multiclass, "three_class_lines", 4, (0, 1, 2), 0.9),
    ],
)
def test_network_jobs_report_counts_and_accuracy(
    spark, tables, query, table, width, classes, bound
):
    valid_condition = f"status = 'good' AND label IN {classes}"
    lines_sql = (
        f"FROM {inputs_sql.parsed_sparse(table, width)} WHERE status <> 'skipped'"
    )
    count_sql = f"SELECT count(*) FILTER ({valid_condition}) AS usable, count(*) AS n {lines_sql}"
    [counts] = run_sql(tables, count_sql).to_pylist()
    [report] = query(spark, tables).collect()
    assert report.n_train + report.n_test == report.n_examples == counts["usable"]
    assert report.n_examples + report.n_rejected == counts["n"]
    assert report.accuracy == report.n_correct / report.n_test >= bound


def test_strict_network_job_rejects_data_narrower_than_input_layer(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": "0 1:-1\n1 1:1 2:0\n" * 20})
    network_settings = NetworkSettings(layers=(3, 2), max_iterations=5)
    output_dir = str(tmp_path / "out")
    metrics = train_network(spark, input_dir, output_dir, network_settings).figures
    assert (metrics["width"], metrics["accuracy"]) == (2, 1)
    with pytest.raises(BadInputError, match="has 2 features"):
        train_network(
            spark, input_dir, output_dir, network_settings, JobSettings(strict=True)
        )


def test_network_job_reports_actual_width_of_data_wider_than_input_layer(
    spark, tmp_path, caplog
):
    input_dir = write_files(
        tmp_path / "in", {"a.txt": "0 1:-1\n1 1:1 5:1\n1 2:1 8:1\n" * 20}
    )
    network_settings = NetworkSettings(layers=(5, 2), max_iterations=5)
    output_dir = str(tmp_path / "out")
    metrics = train_network(spark, input_dir, output_dir, network_settings).figures
    assert (metrics["width"], metrics["n_examples"], metrics["n_rejected"]) == (
        8,
        40,
        20,
    )
    assert "has 8 features, but the input layer takes 5" in caplog.text
    with pytest.raises(BadInputError, match="has 8 features"):
        train_network(
            spark, input_dir, output_dir, network_settings, JobSettings(strict=True)
        )


def test_wide_job_handles_large_indices_and_cleans_up_scratch_files(
    spark, tmp_path, scratch_files
):
    rng = np.random.default_rng(0)
    predictive_indices = {0: 2_000_000, 1: 2**31 - 1}
    lines = [
        f"{label} {rng.integers(1, 500)}:1 {rng.integers(500, 10**6)}:1 {predictive_indices[label]}:1\n"
        for label in [0, 1] * 200
    ]
    input_dir = write_files(tmp_path / "in", {"a.txt": "".join(lines)})
    scratch_before = scratch_files()
    report = train_wide(spark, input_dir, str(tmp_path))
    assert scratch_files() == scratch_before
    assert [report.figures[name] for name in ("n_good", "n_bad", "width")] == [
        400,
        0,
        2**31 - 1,
    ]
    assert report.figures["error_rate"] == 0

    loaded_model = load_model(spark, save_models(spark, [report.model], str(tmp_path)))
    examples_df = get_valid_lines(
        parse_sparse(make_lines_df(spark, [line.strip() for line in lines]))
    )
    assert (
        apply_model(examples_df, loaded_model).collect()
        == apply_model(examples_df, report.model).collect()
    )


def test_wide_report_matches_model_metrics_on_test_split(spark, tables, tmp_path):
    input_path = table_path(tables, "wide_lines")
    report = train_wide(spark, input_path, str(tmp_path))
    _, test_df = JobSettings().sides(read_lines(spark, input_path))
    test_ids = {row.line_id for row in test_df.collect()}
    valid_sql = f"{inputs_sql.parsed_sparse('wide_lines')} WHERE status = 'good' AND label IN (0, 1)"
    valid_pdf = run_sql(tables, f"SELECT * FROM {valid_sql}").to_pandas()
    test_pdf = valid_pdf[valid_pdf.line_id.isin(test_ids)]

    weights = dict(zip(report.model.indices, report.model.weights))
    margins = np.array(
        [
            row.amounts @ [weights.get(i, 0) for i in row.indices]
            for row in test_pdf.itertuples()
        ]
    )
    metrics = report.figures
    labels = test_pdf.label.to_numpy()
    assert (metrics["n_train"], metrics["n_test"]) == (
        len(valid_pdf) - len(test_pdf),
        len(test_pdf),
    )
    assert metrics["error_rate"] == pytest.approx(np.mean((margins > 0) != labels))
    scores = 1 / (1 + np.exp(-margins.clip(-700)))
    assert metrics["area_under_roc"] == pytest.approx(
        compute_pairwise_auc(scores, labels), abs=1e-3
    )
    assert metrics["area_under_roc"] > 0.65
    assert jobs.job_wide_logistic(spark, tables).first().n_test == len(test_pdf)


def test_cache_eviction_does_not_change_outputs(spark, tmp_path, monkeypatch):
    features, labels = generate_logistic_examples(900, [2.0, -1.0])
    labels[::2] = 0
    lines = [f"{label} 1:{row[0]} 2:{row[1]}\n" for label, row in zip(labels, features)]
    input_dir = write_files(
        tmp_path / "in", {"a": "".join(lines[:700]), "b": "".join(lines[700:])}
    )
    original_write = exports.ExportSpec.write
    evicted_rdd_ids = []

    def evict_cache_and_write(*args):
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_write(*args)

    with monkeypatch.context() as patch:
        patch.setattr(exports.ExportSpec, "write", evict_cache_and_write)
        actual_metrics = train_rare_class(
            spark, input_dir, str(tmp_path / "shaken"), width=2
        ).figures
    seeded_settings = replace(RARE_CLASS_SETTINGS, seed=actual_metrics["seed"])
    baseline_metrics = train_rare_class(
        spark, input_dir, str(tmp_path / "calm"), seeded_settings, width=2
    ).figures

    assert evicted_rdd_ids and actual_metrics == pytest.approx(baseline_metrics)
    for export in (exports.PREDICTIONS, *RARE_CLASS_CURVES):
        outputs = (
            np.sort(read_exported_columns(spark, export, tmp_path / run))
            for run in ("shaken", "calm")
        )
        np.testing.assert_allclose(*outputs)


def test_saved_model_scores_labelled_and_unlabelled_points(spark, tables):
    points = run_sql(
        tables, f"SELECT * FROM {inputs_sql.COMPLETE_POINTS} ORDER BY point_id"
    )
    features, labels = extract_features_and_labels(points)
    is_labelled = np.isin(labels, [0, 1])
    scored_pdf = jobs.job_train_save_score(spark, tables).orderBy("point_id").toPandas()

    assert (
        not is_labelled.all()
        and scored_pdf.point_id.tolist() == points["point_id"].to_pylist()
    )
    expected = probability(
        features, fit_reference_weights(features[is_labelled], labels[is_labelled])
    )
    np.testing.assert_allclose(scored_pdf.score, expected, rtol=1e-7)
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()
