"""Tests for nearest-neighbour search against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest

from scorewright.llm import dimension_scan
from scorewright.llm.neighbours import nearest_neighbours, search
from scorewright.llm.vector_index import build_index, normalize_vectors
from tests.support import make_df


def create_embeddings_df(spark, rows):
    df = make_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.coalesce(3).selectExpr("*", "0 AS vector", "0 AS score", "0 AS list_no")


def exact_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id) for rank, vec_id in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_is_at_least_90_percent_with_exact_scores(spark, spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(2000, 96)) + rng.normal(size=(8, 96))[np.arange(2000) % 8]
    )
    vectors *= rng.lognormal(0, spread_of_lengths, (2000, 1))
    embeddings = create_embeddings_df(spark, enumerate(vectors.tolist()))
    rows = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 4 = 0"), 10
    ).collect()

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id in exact_neighbours(vectors, range(0, 2000, 4), 10)
    }
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    np.testing.assert_allclose([row.score for row in rows], exact_scores, rtol=1e-12)


def test_splits_skewed_inverted_list_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    vectors[::3] = 2 * vectors[0]
    embeddings = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings)
    assert index.list_sizes.sum() == 300 and index.list_sizes.max() >= 100

    result = search(
        index, embeddings, 5, len(index.centroids), shard_values=320, block_queries=90
    )
    assert sorted(row[:3] for row in result.collect()) == [
        *exact_neighbours(vectors, range(300), 5)
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1e30, 0.0]), (2, [-1.0, 1e-30])]
    valid_rows += [(3, [2.0, 0.0]), (3, [2.0, 0.0]), (3, [9.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 2.0, 3.0],
    ]
    embeddings = create_embeddings_df(
        spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, start=10)]
    )
    assert sorted(nearest_neighbours(embeddings, embeddings, 20).collect()) == [
        (1, 1, 3, 2e30),
        (1, 2, 2, -1e30),
        (2, 1, 3, -2),
        (2, 2, 1, -1e30),
        (3, 1, 1, 2e30),
        (3, 2, 2, -2),
    ]


def test_empty_tables(spark):
    df = create_embeddings_df(spark, [(1, [1.0])])
    for candidates, queries in ((df.limit(0), df), (df, df.limit(0)), (df, df)):
        assert nearest_neighbours(candidates, queries, 3).collect() == []


def test_prunes_most_candidates_before_last_block():
    class ReadCountingArray(np.ndarray):
        rows_read = 0

        def take(self, indices, axis):
            ReadCountingArray.rows_read += len(indices)
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(8000, 128)) + rng.normal(size=(40, 128))[np.arange(8000) % 40]
    )
    unit_vectors, norms = normalize_vectors(vectors)
    *blocks, last_block = dimension_scan.column_blocks(unit_vectors)
    queries = dimension_scan.VectorBatch(
        np.arange(200), vectors, norms, [*blocks, last_block]
    )
    candidates = dimension_scan.VectorBatch(
        np.arange(8000), vectors, norms, [*blocks, last_block.view(ReadCountingArray)]
    )
    query_ids, vec_ids, _ = dimension_scan.scan_lists(
        queries, candidates, [(queries.ids, candidates.ids)], 5
    )

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id in exact_neighbours(vectors, range(200), 5)
    }
    assert len(ground_truth & set(zip(query_ids, vec_ids))) >= 0.98 * len(ground_truth)
    assert ReadCountingArray.rows_read < 0.1 * 200 * 8000
