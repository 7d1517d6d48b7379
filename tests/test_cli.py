"""Test each CLI command end to end on small input files."""

import json
import shutil

import pytest

from scorewright.cli import main
from scorewright.jobs.evaluation import ALL_CURVES
from scorewright.model import LOGISTIC, Model
from scorewright.sources.exports import PREDICTION_LOG
from scorewright.sources.models import read_models, save_models
from scorewright.sources.tables import table_path
from scorewright.streaming.errors import HourlyErrors
from scorewright.streaming.lines import LineIngestion
from scorewright.streaming.words import (
    BatchSizes,
    BatchWordCounts,
    LiveWordCounts,
    WordTotals,
)
from tests.support import assert_count_near, part_files, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_command


def test_converted_files_can_be_validated_and_trained_on(
    spark, run, small_tables, tmp_path
):
    conversion_metrics = json.loads(
        run("convert", table_path(small_tables, "numeric_lines"), tmp_path)
    )
    libsvm_path = tmp_path / "libsvm"
    report = spark.read.parquet(
        run("validate", libsvm_path, tmp_path, "--width", 5, "--strict")
    )
    assert sum(row.n_good for row in report.collect()) == conversion_metrics["n_good"]

    options = ["--seed", 3, "--part-files"]
    rare_class_metrics = json.loads(
        run("train-rare-class", libsvm_path, tmp_path / "rare", *options)
    )
    assert (rare_class_metrics["seed"], rare_class_metrics["n_good"]) == (
        3,
        conversion_metrics["n_good"],
    )
    assert rare_class_metrics["area_under_roc"] > 0.8
    options = ["--layers", 5, 3, 2, "--max-iterations", 3, "--tolerance", 1e-6]
    assert (
        json.loads(run("train-network", libsvm_path, tmp_path / "net", *options))[
            "n_rejected"
        ]
        == 0
    )
    assert read_models(spark, str(tmp_path / "net/model")).first().layers == [5, 3, 2]


def test_files_can_be_inspected_before_training(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a/x.csv": "1,2,1\n\n", "a/y.txt": "1 3:1\n"}
    )

    def run_and_collect(command, *options):
        return sorted(
            spark.read.parquet(run(command, input_dir, tmp_path, *options)).collect()
        )

    assert run_and_collect("file-sizes") == [("a/x.csv", 2, 1, 5), ("a/y.txt", 1, 0, 5)]
    assert run_and_collect("preview-files", "--pattern", "*/x*", "--width", 2) == [
        ("*/x*", "a", 2, 1, 2, 1, 1, 0)
    ]
    assert run_and_collect("check-network", "--layers", 2, 2, "--pattern", "*/y*") == [
        ("a/y.txt", 1, 3, 1, 0, "too_wide", 3)
    ]


def test_trained_model_scores_stream(spark, run, small_tables, tmp_path):
    lines_path = table_path(small_tables, "numeric_lines")
    metrics = json.loads(
        run("train-numeric", lines_path, tmp_path, "--train-fraction", 0.9)
    )
    assert metrics["n_train"] > 5 * metrics["n_test"]
    run(
        "watch-scores",
        lines_path,
        tmp_path / "stream",
        "--models",
        tmp_path / "model",
        "--once",
    )
    assert (
        spark.read.parquet(str(tmp_path / "stream/scores")).count() == metrics["n_good"]
    )


def test_scoring_requires_only_saved_model_directory(
    spark, run, small_tables, tmp_path
):
    points_path = table_path(small_tables, "labelled_points")
    model_dir = run(
        "train-points", points_path, tmp_path / "training", "--threshold", 0.2
    )
    copied_dir = shutil.copytree(model_dir, tmp_path / "elsewhere")
    scores = spark.read.parquet(
        run("score-points", points_path, tmp_path, "--models", copied_dir)
    ).collect()
    assert scores and all(row.prediction == (row.score > 0.2) for row in scores)


@pytest.mark.parametrize(
    ("training", "line_format", "positive", "negative"),
    [
        (["train-numeric", "--width", 2], "numeric", "1,0,1", "0,1,0"),
        (["train-ratings", "--width", 2], "ratings", "P,N,NB", "N,P,B"),
        (["train-rare-class", "--width", 2], "sparse", "1 1:1", "0 2:1"),
        (["train-wide"], "sparse", "1 7:1", "0 900:1"),
        (["tune-threshold", "--width", 2], "sparse", "1 1:1", "0 2:1"),
        (
            ["select-network", "--layers", 2, 2, "--layers", 2, 2, 2],
            "sparse",
            "1 1:1",
            "0 2:1",
        ),
        (
            ["train-network", "--layers", 2, 2, "--max-iterations", 5],
            "sparse",
            "1 1:1",
            "0 2:1",
        ),
    ],
    ids=["numeric", "ratings", "rare-class", "wide", "tuned", "selected", "network"],
)
def test_each_model_type_scores_new_files(
    spark, run, tmp_path, training, line_format, positive, negative
):
    command, *options = training
    training_dir = write_files(
        tmp_path / "known", {"a.txt": f"{positive}\n{negative}\n" * 30}
    )
    run(command, training_dir, tmp_path, *options)
    scoring_dir = write_files(
        tmp_path / "new", {"b.txt": f"{negative}\nbroken\n{positive}\n"}
    )
    options = ["--models", tmp_path / "model", "--format", line_format, "--log"]
    assert json.loads(run("score-lines", scoring_dir, tmp_path, *options))["n_bad"] == 1

    predictions = spark.read.parquet(str(tmp_path / "scores")).select(
        "line_no", "prediction"
    )
    assert sorted(predictions.collect()) == [(1, 0), (3, 1)]
    assert sorted(PREDICTION_LOG.read(spark, str(tmp_path)).collect()) == [
        (0, 0),
        (1, 1),
    ]


def test_sample_size_option_downsamples_input(run, tables, tmp_path):
    options = [tmp_path, "--sample-size", 4000, "--seed", 1]
    ratings_metrics = json.loads(
        run("train-ratings", table_path(tables, "rating_lines"), *options)
    )
    assert_count_near(ratings_metrics["n_train"] + ratings_metrics["n_test"], 4000)

    lines_path = table_path(tables, "imbalanced_lines")
    rare_class_metrics = json.loads(
        run("train-rare-class", lines_path, *options, "--even")
    )
    assert rare_class_metrics["train_pos"] < 0.2 * 4000
    assert_count_near(rare_class_metrics["train_neg"], rare_class_metrics["train_pos"])


def test_training_without_examples_preserves_existing_model(spark, run, tmp_path):
    model_dir = save_models(spark, [Model("earlier", LOGISTIC, [1.0])], str(tmp_path))
    with pytest.raises(SystemExit, match="nothing to train on"):
        run("train-ratings", write_files(tmp_path / "in", {"a.txt": "P,A\n"}), tmp_path)
    assert read_models(spark, model_dir).first().model_name == "earlier"


def test_evaluates_external_scores_and_exports_curves(run, small_tables, tmp_path):
    scores_path = table_path(small_tables, "case_scores")
    metrics = json.loads(run("evaluate", scores_path, tmp_path, "--threshold", 1))
    assert metrics["n_wrong"] == metrics["n_pos"] and metrics["area_under_roc"] > 0.5
    assert all(len(part_files(tmp_path / curve.folder)) == 1 for curve in ALL_CURVES)


def test_strict_mode_exits_with_error_message(run, small_tables, tmp_path):
    with pytest.raises(SystemExit, match="bad lines, the first at"):
        run(
            "train-ratings",
            table_path(small_tables, "rating_lines"),
            tmp_path,
            "--strict",
        )


def test_named_query_writes_parquet(spark, run, small_tables, tmp_path):
    result = spark.read.parquet(
        run("query", small_tables, tmp_path, "--name", "area_under_roc")
    )
    assert 0.5 < result.first().area_under_roc < 1


@pytest.mark.parametrize(
    ("command", "stored"),
    [
        ("watch-words", lambda *args: BatchWordCounts(*args).counts()),
        ("watch-sizes", lambda *args: BatchSizes(*args).counts()),
        ("watch-totals", lambda *args: WordTotals(*args).totals()),
        ("watch-live", lambda *args: LiveWordCounts(*args).ticks().filter("n > 0")),
        (
            "watch-lines",
            lambda *args: LineIngestion(*args).lines().toDF("path", "word"),
        ),
    ],
)
def test_watch_skips_preexisting_files_but_reads_files_added_between_runs(
    spark, run, tmp_path, command, stored
):
    for name in ("old", "new"):
        run(
            command,
            write_files(tmp_path / "in", {name: name}),
            tmp_path / "out",
            "--once",
        )
    assert [row.word for row in stored(spark, str(tmp_path / "out")).collect()] == [
        "new"
    ]


def test_watch_errors_produces_hourly_error_rates(spark, run, small_tables, tmp_path):
    run("watch-errors", table_path(small_tables, "prediction_log"), tmp_path, "--once")
    assert HourlyErrors(spark, str(tmp_path)).rates().count() > 0
