"""Exact, distributed running totals in descending order.

A plain window would process each group in a single task. Instead, values are bucketed into ranges,
the window is partitioned by range, and each range is offset by the total of all higher ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorewright.functions.formulas import quoted
from scorewright.functions.numbers import nested_literal

RANGES_PER_PARTITION = 16
MAX_RANGES = 2**16
# One in this many distinct values is a boundary candidate, which keeps the sampling pass cheap.
CANDIDATE_SPACING = 256
# A group with fewer sampled boundaries than this is much smaller than a partition and is not split.
MIN_LARGE_GROUP_BOUNDARIES = 4


def running_totals(
    df: DataFrame, order_col: str, aggs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute running totals, with one row per group and distinct value of ``order_col``.

    ``order_col`` must contain finite doubles. Each SQL aggregate in ``aggs`` produces three
    columns: ``name`` for the current value, ``running_name`` for the current and all higher values
    in the group, and ``total_name`` for the whole group.
    """
    agg_df = aggregate_by_keys(df, [*by, order_col], aggs)
    bucketed_df = _assign_ranges(
        agg_df, order_col, by, _sample_range_boundaries(df, order_col, by)
    )

    # Start each range with a sentinel row at infinity that holds the totals of all higher ranges.
    range_sums_df = aggregate_by_keys(
        bucketed_df, [*by, "range_no"], {name: f"sum({name})" for name in aggs}
    )
    offsets_df = accumulate_ranges(range_sums_df, aggs, by).selectExpr(
        *map(quoted, [*by, "range_no"]),
        f"double('inf') AS {order_col}",
        *(f"running_{name} - {name} AS {name}" for name in aggs),
        *(f"total_{name}" for name in aggs),
    )
    running_window = _window_spec_sql(
        map(quoted, [*by, "range_no"]), order_col, "CURRENT ROW"
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            *map(quoted, agg_df.columns),
            *(f"sum({name}) OVER {running_window} AS running_{name}" for name in aggs),
            *(
                f"first(total_{name}) OVER {running_window} AS total_{name}"
                for name in aggs
            ),
        )
        .filter(F.col(order_col) < math.inf)
    )


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def with_range_no(df: DataFrame, column: str, boundaries: Iterable[float]) -> DataFrame:
    """Add ``range_no``, the zero-based bucket of ``column``, split at each boundary and at zero."""
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    bucketizer = Bucketizer(splits=splits, inputCol=column, outputCol="range_no")
    return bucketizer.transform(df).withColumn(
        "range_no", F.col("range_no").cast("int")
    )


def accumulate_ranges(
    range_sums_df: DataFrame, sum_cols: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_name`` and ``total_name`` to a table with one row per group and ``range_no``.

    One task processes all ranges of a group, which is safe because the number of boundaries limits
    the number of ranges.
    """
    # The extra key is always 0. It avoids Spark's warning about an unpartitioned window.
    partition_keys = [*map(quoted, by), "least(range_no, 0)"]
    running_window = _window_spec_sql(partition_keys, "range_no", "CURRENT ROW")
    full_window = _window_spec_sql(partition_keys, "range_no", "UNBOUNDED FOLLOWING")
    return range_sums_df.selectExpr(
        "*",
        *(f"sum({name}) OVER {running_window} AS running_{name}" for name in sum_cols),
        *(f"sum({name}) OVER {full_window} AS total_{name}" for name in sum_cols),
    )


def _window_spec_sql(
    partition_keys: Iterable[str], order_col: str, frame_end: str
) -> str:
    return (
        f"(PARTITION BY {', '.join(partition_keys)} ORDER BY {order_col} DESC "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )


def _sample_range_boundaries(
    df: DataFrame, order_col: str, by: Sequence[str]
) -> list[Row]:
    """Uniformly sample at most ``MAX_RANGES`` distinct values in one pass, without a row count.

    Values are hashed into a fixed number of buckets, and each bucket keeps the value with the
    minimum hash. Duplicates count once, so ranges hold similar numbers of distinct values
    regardless of skew. The choice of boundaries never affects the result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)
    return (
        df.withColumn("ticket", F.xxhash64(*by, order_col))
        .filter(f"shiftrightunsigned(ticket, 1) < {2**63 // CANDIDATE_SPACING}")
        .groupBy(F.expr(f"pmod(ticket, {n_buckets})"))
        .agg(
            F.min_by(order_col, "ticket").alias("cut"),
            F.min_by(F.expr(_group_hash(by)), "ticket").alias("group_hash"),
        )
        .collect()
    )


def _assign_ranges(
    agg_df: DataFrame, order_col: str, by: Sequence[str], sample: list[Row]
) -> DataFrame:
    """Add ``range_no``. Only large groups are split, each at its own sampled boundaries."""
    boundaries = sorted({0.0, *(row.cut for row in sample)})
    bucketed_df = with_range_no(agg_df, order_col, boundaries)
    if not by:
        return bucketed_df
    boundary_counts = Counter(row.group_hash for row in sample)
    large_groups = [
        group
        for group, n in boundary_counts.most_common()
        if n >= MIN_LARGE_GROUP_BOUNDARIES
    ]

    # Give each large group its own block of range indices, and apply its boundaries to that block.
    n_ranges = len(boundaries) + 1
    offsets = {group: i * n_ranges for i, group in enumerate(large_groups, start=1)}
    group_boundaries = (
        offsets[g] + bisect_right(boundaries, value)
        for _, value, g in sample
        if g in offsets
    )
    group_no = F.array_position(
        nested_literal(large_groups, "array<bigint>"), F.expr(_group_hash(by))
    )
    is_large_sql = (
        f"{_group_hash(by)} IN ({', '.join(f'{g}L' for g in large_groups)})"
        if large_groups
        else "false"
    )
    global_index = F.when(
        F.expr(is_large_sql), group_no * n_ranges + F.col("range_no")
    ).otherwise(0)
    indexed_df = bucketed_df.withColumn("range_place", global_index).drop("range_no")
    return with_range_no(indexed_df, "range_place", map(float, group_boundaries)).drop(
        "range_place"
    )


def _group_hash(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, by))})" if by else "0L"
