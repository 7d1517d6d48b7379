"""Tests for joining group statistics back to rows, below and above the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from scorewright.functions.joins import join_group_stats
from tests.support import get_executed_plan


@pytest.mark.parametrize("max_bytes", [10**9, 100])
def test_joins_group_stats_to_each_row_exactly_once(spark, max_bytes):
    row_id = F.col("id")
    join_key = F.when(row_id < 1000, "hot").when(
        row_id >= 1500, (row_id % 500).cast("string")
    )
    df = spark.range(3000).withColumn("key", join_key)
    stats_df = (
        df.groupBy("key")
        .agg(F.count("*").alias("n"))
        .filter("key IS DISTINCT FROM '7'")
    )
    joined_df = join_group_stats(
        df, stats_df, ["key"], "n", max_bytes, max_hot_groups=10
    )

    expected = {"hot": 1000, None: 500, "7": None}
    assert sorted(row.id for row in joined_df.collect()) == list(range(3000))
    assert all(row.n == expected.get(row.key, 3) for row in joined_df.collect())
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (max_bytes == 100)
