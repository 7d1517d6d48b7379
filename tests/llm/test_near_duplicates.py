"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scorewright.llm import near_duplicates, order_minhash
from scorewright.llm.components import connected_components
from scorewright.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from scorewright.llm.order_minhash import signatures, is_similar, spanning_links
from scorewright.workspace import Scratch
from tests.llm.corpus import (
    assert_input_columns_preserved,
    count_row_occurrences,
    create_documents_df,
    edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import make_df


def similarity(a, b):
    lcs_lengths = np.zeros(len(b) + 1, int)
    for item in a:
        lcs_lengths[1:] = np.maximum.accumulate(
            np.maximum(lcs_lengths[1:], lcs_lengths[:-1] + (b == item))
        )
    return lcs_lengths[-1] / (len(a) + len(b) - lcs_lengths[-1])


def min_component_ids(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_clusters(sequences, threshold=0.8):
    pairs = combinations(range(len(sequences)), 2)
    edges = (
        (a, b) for a, b in pairs if similarity(sequences[a], sequences[b]) >= threshold
    )
    return min_component_ids(len(sequences), edges)


def shingles_of(text):
    words = text.split()
    return np.array(
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
    )


@pytest.mark.parametrize(
    "block_shingles", [2**20, 600], ids=["whole buckets", "split buckets"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    base = generate_text(100, "family")
    chain = [generate_text(100, "chain")]
    for step in range(12):
        chain.append(replace_words(chain[-1], 2, step))
    words = base.split()
    texts = [replace_words(base, 1 + seed % 3, seed) for seed in range(45)] + chain
    texts += [
        " ".join(words[50:] + words[:50]),
        *(generate_text(60, seed) for seed in range(5)),
    ]
    random.Random(0).shuffle(texts)

    docs = create_documents_df(spark, enumerate(texts))
    rows = group_near_duplicates(
        docs, NearDuplicateSettings(block_shingles=block_shingles)
    ).collect()
    expected = brute_force_clusters([*map(shingles_of, texts)])
    assert sorted((row.doc_id, row.class_id, row.class_size) for row in rows) == [
        (doc_id, cluster_id, expected.count(cluster_id))
        for doc_id, cluster_id in enumerate(expected)
    ]
    assert 10 < len(set(expected)) < 50


def test_shared_boilerplate_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_block_pairs")
    texts = [
        f"{generate_text(40, seed)} {generate_text(80, 'boilerplate')}"
        for seed in range(300)
    ]
    docs = create_documents_df(spark, enumerate([*texts, f"{texts[7]} again"]))
    clusters_df = group_near_duplicates(
        docs, NearDuplicateSettings(block_shingles=4000)
    )
    assert count_row_occurrences(
        clusters_df.filter("doc_id != class_id"), "doc_id", "class_id"
    ) == {(300, 7): 1}


def test_keeps_one_row_per_cluster_with_edge_cases(spark):
    edge_cases = edge_case_documents()
    long_text = edge_cases[3][1]
    null_id_text = edge_cases[9][1]
    duplicates = [(1, replace_words(long_text, 500, 0)), (2, null_id_text.upper())]
    duplicates += [(3, "Hi, you!"), (4, "hi you")]
    docs = create_documents_df(
        spark, [*edge_cases, *duplicates, *[(None, "no id at all")] * 2]
    )

    deduplicated_df = drop_near_duplicates(docs)
    expected_ids = [1, 2, 3, 9000, 9002, 9004, 9005, 9005, 9006, None]
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert_input_columns_preserved(deduplicated_df, docs)


def test_empty_table_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_banded_alignment_matches_full_alignment(monkeypatch):
    monkeypatch.setattr(order_minhash, "STRIP_ROWS", 4)
    rng = np.random.default_rng(0)
    for _ in range(400):
        a, b = (rng.integers(0, 4, rng.integers(1, 40)) for _ in range(2))
        exact = similarity(a, b)
        assert not is_similar(a, b, exact + 1e-4)
        assert exact == 0 or is_similar(a, b, exact)


def test_links_form_spanning_forest():
    rng = np.random.default_rng(1)
    sequences = [
        np.where(rng.random(30) < 0.2, 50, np.arange(30) % 20) for _ in range(60)
    ]
    edges = list(spanning_links(np.concatenate(sequences), np.arange(61) * 30, 0.8))
    cluster_ids = brute_force_clusters(sequences)
    assert min_component_ids(60, edges) == cluster_ids
    assert 0 < len(edges) == 60 - len(set(cluster_ids))


def test_signatures_are_sensitive_to_order_and_repetition():
    items = np.arange(1, 1001, dtype=np.uint64)
    edited = np.where(items % 9 == 0, items + 5000, items)
    variants = [items, edited, items[::-1], np.tile(items, 4)]
    offsets = np.cumsum([0, *map(len, variants)])
    original, *others = signatures(np.concatenate(variants), offsets, 1000, 3)
    match_rates = [(other == original).mean() for other in others]
    assert match_rates == pytest.approx([0.8**3, 0, 0.25**3], abs=0.05)


def test_connected_components_of_long_paths_and_star_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    nodes = random.Random(0).sample(range(600), 600)
    edges = [pair for i, pair in enumerate(zip(nodes[:400], nodes[1:400])) if i % 150]
    edges += [(nodes[400], leaf) for leaf in nodes[401:]]
    random.Random(1).shuffle(edges)
    with Scratch(session, "test") as scratch:
        actual = connected_components(
            make_df(session, edges * 2, "a bigint, b bigint"), scratch
        ).collect()
    expected_roots = min_component_ids(600, edges)
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]
