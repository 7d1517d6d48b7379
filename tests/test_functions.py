"""Unit tests for column expressions on hand-picked values."""

import math

import pytest
from pyspark.sql import functions as F

from scorewright.functions import formulas, globs, numbers, text
from scorewright.functions.columns import derive_columns
from tests.support import make_df


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over the ``value`` column and return one result per input value."""
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_split_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "  ": [],
        "a\tb\t": ["a\tb\t"],
    }
    assert evaluate_expression(spark, text.split_words(F.col("value")), cases) == list(
        cases.values()
    )


def test_split_lines_ignores_trailing_line_terminator(spark):
    cases = {
        "": [],
        "\n": [""],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\rb": ["a", "", "b"],
    }
    assert evaluate_expression(spark, text.split_lines(F.col("value")), cases) == list(
        cases.values()
    )


def test_split_csv_fields_drops_only_trailing_empty_fields(spark):
    cases = {"a,b,,": ["a", "b"], ",,a": ["", "", "a"], "a,,,b": ["a", "", ""]}
    assert evaluate_expression(
        spark, F.expr(formulas.split_csv_fields("value", 3)), cases
    ) == list(cases.values())


def test_truncate_rounds_toward_zero_at_any_magnitude(spark):
    values = [1.7, -0.5, -1.0, 1e300, math.nan, math.inf, None]
    truncated = evaluate_expression(spark, numbers.truncate("value"), values, "double")
    assert list(map(repr, truncated)) == [
        "1.0",
        "0.0",
        "-1.0",
        "1e+300",
        "None",
        "None",
        "None",
    ]


def test_all_finite_never_returns_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    results = evaluate_expression(spark, numbers.all_finite("value"), values, "double")
    assert results == [True, True] + [False] * 4


def test_score_is_valid_probability_when_terms_overflow_with_opposite_signs(spark):
    extreme_values = [(1e308, -1.5e308), (1.5e308, -1e308), (1e308, -1e308)]
    df = make_df(spark, extreme_values, "a double, b double")
    score = formulas.sigmoid(formulas.dot("array(4D, 4D)", ["a", "b"]))
    assert [row[0] for row in df.selectExpr(score).collect()] == [0.0, 1.0, 0.5]


def test_derive_columns_preserves_special_characters_and_rejects_name_collisions(spark):
    df = spark.range(1).toDF("a.b `c`")
    derived_df = derive_columns(
        df, {"step": formulas.quoted("a.b `c`") + " + 2"}, {"result": "step * step"}
    )
    assert derived_df.first().asDict() == {"a.b `c`": 0, "result": 4}
    with pytest.raises(ValueError, match="Step"):
        derive_columns(df.toDF("Step"), {"step": "1"}, {"result": "step"})


@pytest.mark.parametrize("glob", ["{a,b", "a[0-9"])
def test_rejects_malformed_glob(spark, glob):
    with pytest.raises(ValueError, match="Unclosed"):
        globs.matches_glob(F.col("path"), glob)
