"""Tests that compare approximate word frequencies with exact counts."""

import pytest
from pyspark.sql import functions as F

from scorewright.operators.words import frequent_words, top_words, word_counts
from scorewright.plans.words import frequent_words_approx
from scorewright.sources.tables import read_table
from tests.support import get_executed_plan


def assert_within_error_bounds(estimates_df, lines_df):
    exact_counts = dict(word_counts(lines_df).collect())
    estimates = dict(estimates_df.collect())
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * total


@pytest.mark.parametrize("source", ["tables", "odd_tables", "empty_tables"])
def test_frequent_inbox_words_are_within_error_bounds(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    lines_df = read_table(spark, tables_dir, "inbox_lines")
    assert_within_error_bounds(frequent_words_approx(spark, tables_dir), lines_df)


def test_error_bounds_hold_when_rare_words_saturate_sketches(spark):
    common_word = F.when(
        F.col("id") < 30_000, F.concat(F.lit("common"), F.floor(F.sqrt("id") / 4))
    )
    text = F.coalesce(common_word, F.concat(F.lit("rare"), F.col("id")))
    lines_df = spark.range(0, 300_000, numPartitions=6).select(text.alias("line_text"))
    estimates_df = frequent_words(lines_df)
    assert estimates_df.count() > 20
    assert_within_error_bounds(estimates_df, lines_df)


def test_top_words_applies_partial_limit_before_shuffle(spark, small_tables):
    counts_df = word_counts(read_table(spark, small_tables, "inbox_lines"), ["path"])
    assert "row_number(), 10, Partial" in get_executed_plan(
        top_words(counts_df, ["path"])
    )
