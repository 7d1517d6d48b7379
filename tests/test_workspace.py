"""Tests for the shared scratch directory and DataFrame caching."""

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from scorewright.plans import experiments, jobs, sampling, training
from scorewright.plans.catalog import discover_queries
from scorewright.workspace import (
    MIN_TASK_VALUES,
    Scratch,
    materialize_as_parquet,
    cached,
    checkpoint_df,
    new_temp_path,
    prepare_for_repeated_scans,
    run_concurrently,
    scratch_released,
    shared_folder,
    repartition_for_parallelism,
)

OPEN_ENDED = [
    name
    for name, query in discover_queries().items()
    if query.__module__
    in {module.__name__ for module in (experiments, jobs, sampling, training)}
]


def make_mock_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session({}))


def test_temp_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_temp_path(spark, "x")
    second_path = new_temp_path(spark, "x")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_scratch_context_deletes_only_its_own_files(spark, scratch_files):
    retained_df = materialize_as_parquet(spark.range(3), "kept")
    files_before = scratch_files()
    with scratch_released(), Scratch(spark, "own") as scratch:
        scratch.table(checkpoint_df(spark.range(5)))
        run_concurrently(
            spark, [lambda: materialize_as_parquet(spark.range(4), "threaded")]
        )
        assert scratch_files() > files_before
    assert scratch_files() == files_before and retained_df.count() == 3


def test_partition_count_for_repeated_scans_scales_with_data_size(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(50).selectExpr("id", "id AS value")
    partitions_by_size = {
        1: 1,
        2 * MIN_TASK_VALUES: min(2, cores),
        cores * 2**25: 2 * cores,
    }
    for n_values, expected in partitions_by_size.items():
        assert (
            prepare_for_repeated_scans(df, "id", n_values).rdd.getNumPartitions()
            == expected
        )


def test_only_outermost_cache_context_unpersists(spark):
    with cached(spark.range(77)) as outer_df:
        with cached(spark.range(77)):
            pass
        assert outer_df.storageLevel != StorageLevel.NONE
    assert outer_df.storageLevel == StorageLevel.NONE


def test_only_medium_sized_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    for n_partitions, expected in (
        (1, 1),
        (2, cores if cores >= 4 else 2),
        (3 * cores, 3 * cores),
    ):
        df = spark.range(100, numPartitions=n_partitions)
        assert repartition_for_parallelism(df, "id").rdd.getNumPartitions() == expected


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


@pytest.mark.parametrize("source", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", OPEN_ENDED)
def test_queries_handle_edge_case_tables_and_leave_cache_empty(
    spark, request, name, source
):
    discover_queries()[name](spark, request.getfixturevalue(source)).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
