"""Tests for the proportions and determinism of splitting, sampling and class rebalancing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorewright.operators import sampling
from scorewright.plans import sampling as queries
from scorewright.plans.inputs_sql import dense_examples
from scorewright.sources.tables import read_table
from tests.support import assert_count_near, make_df, run_sql


def make_binary_labels_df(spark, n_pos, n_neg):
    return spark.range(n_pos + n_neg).withColumn(
        "label", (F.col("id") < n_pos).cast("double")
    )


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: sampling.split(df, "id"),
        lambda df: sampling.sample(df, "id", 0.1),
        lambda df: sampling.sample_approx_size(df, "id", 100),
        lambda df: sampling.rebalance(df, "id"),
    ],
)
def test_seeded_sampling_is_independent_of_order_and_partitioning(spark, choose):
    df = make_binary_labels_df(spark, 200, 1800)
    shuffled_df = df.orderBy(F.desc("id")).repartition(7)
    assert sorted(choose(df).collect()) == sorted(choose(shuffled_df).collect())


def test_sampling_is_independent_across_seeds_and_operations(spark):
    in_train_a, in_train_b = (
        sampling.is_in_train_split("id", 0.5, seed) for seed in (11, 12)
    )
    in_sample = sampling.is_in_sample("id", 0.5, 11)
    counts_df = spark.range(80_000).groupBy(in_train_a, in_train_b, in_sample).count()
    assert counts_df.count() == 8
    for row in counts_df.collect():
        assert_count_near(row["count"], 10_000)


def test_unseeded_split_varies_across_calls_but_is_stable_across_actions(spark):
    train_df, test_df = sampling.sides(
        sampling.split(spark.range(1000), "id", 0.8, seed=None)
    )
    other_train_df, _ = sampling.sides(
        sampling.split(spark.range(1000), "id", 0.8, seed=None)
    )
    assert train_df.collect() == train_df.collect() != other_train_df.collect()
    assert sorted(row.id for row in train_df.collect() + test_df.collect()) == list(
        range(1000)
    )


def test_surrogate_key_allows_splitting_duplicate_rows(spark):
    df = sampling.with_surrogate_key(
        spark.range(1000).select(F.lit(1.0).alias("label")), "key"
    )
    train_df, test_df = sampling.sides(sampling.split(df, "key"))
    assert_count_near(train_df.count(), 600)
    assert train_df.union(test_df).distinct().count() == 1000


@pytest.mark.parametrize(
    ("n_pos", "n_neg", "even", "chance"),
    [
        (3000, 9000, False, 0.5),
        (3000, 9000, True, 1 / 3),
        (10, 20, False, 1),
        (10, 15, False, 1),
        (10, 10, False, 1),
        (10, 5, False, 1),
        (0, 10, False, 0),
    ],
)
def test_rebalance_keeps_positives_and_downsamples_negatives(
    spark, n_pos, n_neg, even, chance
):
    rebalanced_df = sampling.rebalance(
        make_binary_labels_df(spark, n_pos, n_neg), "id", even=even
    )
    label_counts = Counter(row.label for row in rebalanced_df.collect())
    assert label_counts[1] == n_pos
    assert_count_near(label_counts[0], chance * n_neg)
    if chance in (0, 1):
        assert label_counts[0] == chance * n_neg


def test_labels_are_truncated_only_in_test_split(spark):
    df = make_df(spark, enumerate([1.7, -0.5, -1.0] * 40), "id bigint, label double")
    split_df = sampling.split_rebalanced(df, "id", 0.5, seed=1)
    assert set(split_df.select("side", "label", "label_class", "kept").collect()) == {
        ("train", 1.7, 1.7, False),
        ("train", -0.5, -0.5, False),
        ("train", -1.0, -1.0, False),
        ("test", 1.7, 1.0, True),
        ("test", -0.5, 0.0, True),
        ("test", -1.0, -1.0, False),
    }


def test_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.sample(spark.range(3), "id", 1.5)


def test_seeded_split_preserves_rows_and_train_ratio_per_dataset(spark, tables):
    split_df = queries.split_seeded(spark, tables)
    df = read_table(spark, tables, "labelled_points")
    assert (
        split_df.count() == df.count() and split_df.drop("side").exceptAll(df).isEmpty()
    )
    counts_df = split_df.rollup("dataset").agg(
        F.count("*"), F.count_if(F.col("side") == "train")
    )
    for _, count, n_train in counts_df.collect():
        assert abs(n_train - 0.6 * count) <= 3 * math.sqrt(count)


def test_unseeded_split_includes_all_valid_lines(spark, tables):
    rows = queries.split_unseeded(spark, tables).collect()
    valid_lines = run_sql(
        tables, f"SELECT line_id FROM {dense_examples('imbalanced_lines', 5)}"
    )
    assert sorted(row.line_id for row in rows) == sorted(
        valid_lines["line_id"].to_pylist()
    )
    assert_count_near(sum(row.side == "test" for row in rows), 0.2 * len(rows))


def test_samples_approximate_requested_size(spark, tables, odd_tables):
    n_points = read_table(spark, tables, "labelled_points").count()
    assert_count_near(queries.sample_fraction(spark, tables).count(), n_points / 10)
    assert_count_near(queries.sample_to_size(spark, tables).count(), 1000)
    n_lines = read_table(spark, odd_tables, "numeric_lines").count()
    assert queries.sample_to_size(spark, odd_tables).count() == n_lines < 1000


def assert_downsampled(before: Counter, after: Counter):
    """Check negative downsampling per group, given row counts keyed by (group, class)."""
    assert {label for _, label in after} <= {0, 1}
    for group in {group for group, _ in before}:
        n_pos, n_neg = before[group, 1], before[group, 0]
        assert after[group, 1] == n_pos
        if n_neg <= 2 * n_pos or n_pos == 0:
            assert after[group, 0] == (n_neg if n_pos else 0)
        else:
            assert_count_near(after[group, 0], n_neg * n_pos / (n_neg - n_pos))


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_downsampling_uses_global_or_per_dataset_class_counts(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    points_df = read_table(spark, tables_dir, "labelled_points")
    group_keys = {
        queries.rebalance_classes: F.lit(0),
        queries.rebalance_by_dataset: "dataset",
    }
    for query, key in group_keys.items():
        before_df, after_df = (
            df.select(key, "label") for df in (points_df, query(spark, tables_dir))
        )
        assert_downsampled(Counter(before_df.collect()), Counter(after_df.collect()))


def test_train_and_test_splits_are_downsampled_independently(spark, tables):
    rows = queries.split_and_rebalance(spark, tables).collect()
    assert_count_near(sum(row.side == "test" for row in rows), 0.2 * len(rows))
    assert_downsampled(
        Counter((row.side, row.label_class) for row in rows),
        Counter((row.side, row.label_class) for row in rows if row.kept),
    )
