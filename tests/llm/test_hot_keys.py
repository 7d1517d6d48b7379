"""Tests for deduplication with skewed join keys and lookup tables too large to broadcast."""

import random

import pytest

from scorewright.functions.joins import join_stored_facts
from scorewright.llm import frames
from scorewright.llm.components import connected_components
from scorewright.llm.near_duplicates import group_near_duplicates
from scorewright.workspace import Scratch
from tests.llm.corpus import create_documents_df, generate_text, replace_words
from tests.llm.test_near_duplicates import min_component_ids
from tests.llm.test_repeats import find_repeats_brute_force, collect_repeated_spans
from tests.support import make_df

HOT_KEY_COUNT = 200


@pytest.fixture
def unforeseen(monkeypatch):
    """Force shuffle joins and record the row count of each join's most frequent unmatched key."""
    max_unmatched_counts = []

    def recording_join(df, lookup_df, keys, size, **_):
        unmatched_df = df.select(keys).join(lookup_df.select(keys), keys, "left_anti")
        max_unmatched_counts.append(
            unmatched_df.groupBy(keys).count().groupBy().max("count").first()[0] or 0
        )
        return join_stored_facts(df, lookup_df, keys, size, max_broadcast_bytes=500)

    monkeypatch.setattr(frames, "join_stored_facts", recording_join)
    return max_unmatched_counts


def test_finds_repeats_with_skewed_duplicates_short_texts_and_shared_footer(
    spark, unforeseen
):
    texts = [generate_text(50, "copied"), "Not found"] * HOT_KEY_COUNT
    texts += [
        f"{generate_text(5, seed)} {generate_text(30, 'footer')}"
        for seed in range(HOT_KEY_COUNT)
    ]
    rows = list(enumerate(texts))
    assert collect_repeated_spans(
        create_documents_df(spark, rows), 100
    ) == find_repeats_brute_force(rows, 100)
    assert max(unforeseen) < HOT_KEY_COUNT / 10


def test_groups_near_duplicates_with_skewed_exact_duplicates(spark, unforeseen):
    originals = [generate_text(100, seed) for seed in range(20)]
    texts = [
        *originals,
        *(replace_words(text, 1, 0) for text in originals),
        *[generate_text(50, "hot")] * HOT_KEY_COUNT,
    ]
    clusters_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts))
    ).select("doc_id", "class_id")
    assert sorted(clusters_df.collect()) == list(
        enumerate([*range(20), *range(20), *[40] * HOT_KEY_COUNT])
    )
    assert max(unforeseen) < HOT_KEY_COUNT / 10


def test_connected_components_when_large_star_converges_before_long_path(
    spark, unforeseen
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    path = random.Random(0).sample(range(HOT_KEY_COUNT, HOT_KEY_COUNT + 16), 16)
    edges = [*((leaf, 0) for leaf in range(1, HOT_KEY_COUNT)), *zip(path, path[1:])]
    with Scratch(session, "test") as scratch:
        actual = connected_components(
            make_df(session, edges, "a bigint, b bigint"), scratch
        ).collect()
    expected_roots = min_component_ids(HOT_KEY_COUNT + 16, edges)
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]
    assert max(unforeseen) < HOT_KEY_COUNT / 10
