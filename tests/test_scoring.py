"""Tests for model persistence and scoring, including model tables that need multiple scans."""

import pytest

from scorewright.model import LOGISTIC, NETWORK, WIDE, Model
from scorewright.operators import scoring
from scorewright.plans import scoring as queries
from scorewright.plans import scoring_sql
from scorewright.sources.models import load_model, read_models, save_models
from scorewright.sources.screening import get_valid_lines
from scorewright.sources.sparse import parse_sparse
from scorewright.sources.tables import table_path
from tests.support import (
    assert_same_table,
    get_executed_plan,
    make_df,
    make_lines_df,
    run_sql,
)


def test_positive_prediction_requires_score_strictly_above_threshold(spark):
    points_df = make_df(spark, [(0.0,), (1e6,), (-1e6,)], "f0 double")
    models = [
        Model("set", LOGISTIC, [1.0], threshold=0.5),
        Model("cleared", LOGISTIC, [1.0]),
    ]
    scored_df = scoring.score_logistic(points_df, ["f0"], models)
    assert set(scored_df.select("model_name", "score", "prediction").collect()) == {
        ("set", 0.5, 0.0),
        ("set", 1.0, 1.0),
        ("set", 0.0, 0.0),
        *(("cleared", score, None) for score in (0.0, 0.5, 1.0)),
    }


def test_save_models_overwrites_existing_models_and_preserves_precision(
    spark, tmp_path
):
    save_models(spark, [Model("earlier", LOGISTIC, [1.0])], str(tmp_path))
    models = [
        Model("line", LOGISTIC, [0.1 + 0.2, -1e-300], threshold=0.3),
        Model("net", NETWORK, [1 / 3] * 4, layers=[1, 2]),
    ]
    loaded_df = read_models(spark, save_models(spark, models, str(tmp_path))).orderBy(
        "model_name"
    )
    assert [Model(**row.asDict()) for row in loaded_df.collect()] == models


def test_load_model_selects_by_name_and_rejects_invalid_models(spark, odd_tables):
    models_path = table_path(odd_tables, "saved_models")
    assert load_model(spark, models_path, "three").layers == [4, 5, 4, 3]
    assert load_model(spark, models_path, "nan threshold").threshold is None
    expected_errors = {
        None: "several",
        "diverged": "no such",
        "two cut": "fit",
        "no layers": "fit",
    }
    for name, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            load_model(spark, models_path, name)


def test_sparse_scoring_handles_positive_and_negative_overflow(spark):
    lines = [
        "0 1:1e308 2:-1.5e308",
        "0 1:1.5e308 2:-1e308",
        "0 1:1e308 2:-1e308 3:1e308",
        "0",
    ]
    valid_df = get_valid_lines(parse_sparse(make_lines_df(spark, lines)))
    scored_df = scoring.apply_model(valid_df, Model("steep", WIDE, [4.0, 4.0])).orderBy(
        "line_id"
    )
    assert scored_df.select("score", "n_unknown").collect() == [
        (0, 0),
        (1, 0),
        (0.5, 1),
        (0.5, 0),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.logistic_score, scoring_sql.POINT_SCORES),
        (queries.logistic_score_sparse, scoring_sql.WIDE_SCORES),
        (queries.mlp_predict_multiclass, scoring_sql.THREE_CLASS_PREDICTIONS),
    ],
    ids=["dense", "sparse", "network"],
)
def test_large_model_table_is_scored_in_batches(
    spark, odd_tables, monkeypatch, query, sql
):
    monkeypatch.setattr(scoring, "MAX_WEIGHTS_PER_SCAN", 10)
    assert_same_table(query(spark, odd_tables).toArrow(), run_sql(odd_tables, sql))


def test_scoring_plan_has_no_join_or_shuffle(spark, small_tables):
    plan = get_executed_plan(queries.logistic_score(spark, small_tables))
    assert "Join" not in plan and "Exchange" not in plan
