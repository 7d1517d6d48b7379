"""Approximate maximum inner product search.

Each query probes the inverted lists of its nearest centroids. The number of probes is calibrated
to reach a target recall, using brute-force results for a sample of the queries.

The lists are concatenated and split into shards of bounded size, so a huge list spans many shards.
The queries that probe a shard are split into blocks of bounded size, and each (shard, block) tile
is processed by one ``dimension_scan``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numbers import nested_literal
from scorewright.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from scorewright.llm.dimension_scan import (
    TopKScores,
    VectorBatch,
    column_blocks,
    scan_lists,
)
from scorewright.llm.frames import bounded_sample, join_lookup
from scorewright.llm.vector_index import (
    VectorIndex,
    build_index,
    normalize_vectors,
    split_batches,
    to_matrix,
    select_valid_vectors,
)
from scorewright.workspace import materialize_as_parquet, create_local_df

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 256
SHARD_VALUES = 2**19
BLOCK_QUERIES = 2048

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, excluding itself.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1.
    Scores are exact, in double precision, and ties go to the smaller id. If there are fewer than
    ``k`` candidates, all are returned. Rows are skipped if their id is null, or their vector is
    null, zero, not of the most common length or has a null or non-finite component. For duplicate
    ids, the vector that sorts first is used. If either input is empty, the result is empty.
    """
    index = build_index(embeddings)
    if index is None:
        return create_local_df(embeddings.sparkSession, [], NEIGHBOURS_SCHEMA)
    return search(
        index, queries, k, probes_for_recall(index, queries, k, target_recall)
    )


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    n_samples: int = CALIBRATION_QUERIES,
) -> int:
    """Return the minimum number of lists to probe to reach ``recall`` on a sample of the queries."""
    n_dims = len(index.rotation)
    valid_queries = select_valid_vectors(queries, n_dims)
    sample = bounded_sample(
        valid_queries, "vec_id", n_samples, valid_queries.count(), seed=-1
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_matrix(sample["vector"], n_dims)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKScores(len(query_ids), k)
        for batch in split_batches(batches):
            candidate_ids = batch["vec_id"].to_numpy()
            scores = query_vectors @ to_matrix(batch["vector"], n_dims).T
            query_idx, candidate_idx = np.nonzero(
                (scores >= top_k.to_beat[:, None])
                & (query_ids[:, None] != candidate_ids)
            )
            top_k.add(
                query_idx,
                candidate_ids[candidate_idx],
                scores[query_idx, candidate_idx],
            )
        yield _to_score_batch(query_ids, *top_k.result())

    ground_truth = _rank_top_k(
        index.entries.select("vec_id", "vector").mapInArrow(
            search_brute_force, _SCORES_SCHEMA
        ),
        k,
    )
    neighbour_lists = (
        index.entries.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "list_no")
        .collect()
    )
    list_ranks_by_query = dict(
        zip(query_ids, np.argsort(_probe_order(query_vectors, index.centroids), axis=1))
    )
    probe_ranks = [
        list_ranks_by_query[query_id][list_no] for query_id, list_no in neighbour_lists
    ]
    return int(np.quantile(probe_ranks or [0], recall, method="higher")) + 1


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Search ``index`` like ``nearest_neighbours``, probing ``n_probes`` lists per query.

    More lists are probed if those hold fewer than ``k`` other vectors. Tiles are evenly sized, with
    up to about ``shard_values`` indexed vector components and ``block_queries`` queries each.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rotation = index.rotation
    n_dims = len(rotation)
    n_rows = int(index.list_sizes.sum())
    shard_rows = math.ceil(n_rows / math.ceil(n_rows * n_dims / shard_values))
    valid_queries = select_valid_vectors(queries, n_dims)
    routed_queries = materialize_as_parquet(
        _route_queries(index, valid_queries, k, n_probes, shard_rows), "probes"
    )
    shard_loads = materialize_as_parquet(
        routed_queries.groupBy("shard").count(), "shard-loads"
    )

    def with_n_blocks(df: DataFrame) -> DataFrame:
        joined, lookup_col = join_lookup(
            df, {"shard": F.col("shard")}, shard_loads, "count"
        )
        n_blocks = F.ceil(F.col(lookup_col)["count"] / block_queries)
        return joined.withColumn("n_blocks", n_blocks).drop(lookup_col)

    def scan(entries: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return pa.table(_scan_tile(entries, tile_queries, rotation, k))

    list_start, list_size = (
        nested_literal(values.tolist(), "array<long>")[F.col("list_no")]
        for values in (sizes_to_offsets(index.list_sizes), index.list_sizes)
    )
    position = list_start + F.pmod(F.xxhash64("vec_id"), list_size)
    sharded_entries = with_n_blocks(
        index.entries.withColumn("shard", F.floor(position / shard_rows))
    )
    replicated_entries = sharded_entries.withColumn(
        "block", F.expr("explode(sequence(0L, n_blocks - 1))")
    )
    query_blocks = with_n_blocks(routed_queries).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), "n_blocks")
    )
    tiles = replicated_entries.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    return _rank_top_k(tiles.applyInArrow(scan, _SCORES_SCHEMA), k)


def _probe_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -normalize_vectors(vectors)[0] @ centroids.T, axis=1, kind="stable"
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int, shard_rows: int
) -> DataFrame:
    """Return one row per query and probed shard, with the lists to scan in that shard."""
    centroids = index.centroids
    list_sizes = index.list_sizes
    offsets = sizes_to_offsets(list_sizes)
    first_shard = offsets[:-1] // shard_rows
    n_shards = np.where(
        list_sizes > 0, (offsets[1:] - 1) // shard_rows - first_shard + 1, 0
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            probe_order = _probe_order(
                to_matrix(batch["vector"], centroids.shape[1]), centroids
            )
            is_probed = (
                np.cumsum(list_sizes[probe_order], axis=1) - list_sizes[probe_order]
                <= k
            )
            is_probed[:, :n_probes] = True
            lists = probe_order[is_probed]
            shards = concat_ranges(first_shard[lists], n_shards[lists])
            query_idx, lists = np.repeat(
                [np.nonzero(is_probed)[0], lists], n_shards[lists], axis=1
            )
            sort_order = np.lexsort((shards, query_idx))
            group_offsets = run_offsets(query_idx[sort_order], shards[sort_order])
            group_starts = sort_order[group_offsets[:-1]]
            yield pa.record_batch(
                {
                    "shard": shards[group_starts],
                    "query_id": batch["vec_id"].take(query_idx[group_starts]),
                    "query": batch["vector"].take(query_idx[group_starts]),
                    "lists": pa.ListArray.from_arrays(
                        group_offsets, lists[sort_order].astype(np.int32)
                    ),
                }
            )

    schema = "shard long, query_id long, query array<double>, lists array<int>"
    return queries.mapInArrow(route_batches, schema)


def _scan_tile(
    entries: pa.Table, tile_queries: pa.Table, rotation: np.ndarray, k: int
) -> pa.RecordBatch:
    n_dims = len(rotation)
    query_vectors = to_matrix(tile_queries["query"], n_dims)
    unit_vectors, norms = normalize_vectors(query_vectors)
    queries = VectorBatch(
        tile_queries["query_id"].to_numpy(),
        query_vectors,
        norms,
        column_blocks(unit_vectors @ rotation),
    )
    rotated = flatten_bytes(entries["rotated"].combine_chunks())[0].view(np.float32)
    candidates = VectorBatch(
        entries["vec_id"].to_numpy(),
        to_matrix(entries["vector"], n_dims),
        entries["norm"].to_numpy(),
        column_blocks(rotated.reshape(-1, n_dims)),
    )

    entry_lists = entries["list_no"].to_numpy()
    probed_lists = pc.list_flatten(tile_queries["lists"]).to_numpy()
    sort_order = np.argsort(probed_lists, kind="stable")
    query_idx = pc.list_parent_indices(tile_queries["lists"]).to_numpy()[sort_order]
    group_offsets = run_offsets(probed_lists[sort_order])
    probes = (
        (
            query_idx[start:end],
            np.flatnonzero(entry_lists == probed_lists[sort_order[start]]),
        )
        for start, end in zip(group_offsets, group_offsets[1:])
    )
    return _to_score_batch(queries.ids, *scan_lists(queries, candidates, probes, k))


def _to_score_batch(
    query_ids: np.ndarray,
    query_idx: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
