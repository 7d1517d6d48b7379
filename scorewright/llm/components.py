"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.frames import join_lookup
from scorewright.workspace import Scratch

BATCHES_PER_CONTRACTION = 64
# Centres of larger stars stay in the lookup table after converging, so the join has their sizes.
SMALL_STAR_SIZE = 64

_UNCONVERGED_CONDITION = "n_parents > 1 OR n_parents = 1 AND n_children > 0"


def connected_components(input_edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration contracts the edges within each partition, then
    repoints each node to its grandparent (pointer jumping). This converges in a logarithmic number
    of iterations, when every component is a star. Edges are partitioned by their first column, so
    put the centre of a very large star in the second column to avoid skew.
    """
    edges_df = input_edges_df.toDF("node", "root")
    stale_tables = []
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        forest_df = scratch.table(
            partitioned_df.mapInArrow(_contract_edges, edges_df.schema)
        )
        scratch.release(*stale_tables)
        parents_df = forest_df.selectExpr(
            "root AS node", "null AS root", "1 AS is_parent"
        )
        endpoints_df = forest_df.withColumn("is_parent", F.lit(0)).union(parents_df)
        lookup_df = scratch.table(
            endpoints_df.groupBy("node")
            .agg(
                F.min("root").alias("root"),
                F.count("root").alias("n_parents"),
                F.sum("is_parent").alias("n_children"),
            )
            .filter(f"{_UNCONVERGED_CONDITION} OR n_children > {SMALL_STAR_SIZE}")
        )
        if lookup_df.filter(_UNCONVERGED_CONDITION).isEmpty():
            return forest_df
        joined_df, parent_col = join_lookup(
            forest_df, {"node": F.col("root")}, lookup_df, "n_children"
        )
        edges_df = joined_df.select(
            "node", F.coalesce(F.col(parent_col)["root"], "root").alias("root")
        )
        stale_tables = [forest_df, lookup_df]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.concat_batches(chunk)
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        parents = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            left, right = parents[left], parents[right]
        leaves = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(leaves), "root": nodes.take(parents[leaves])}
        )
