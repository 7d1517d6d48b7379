"""Tests for repeated substring detection against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.llm import prefix_doubling
from scorewright.llm.repeats import bytes_outside_spans, find_repeats, remove_repeats
from tests.llm.corpus import (
    assert_input_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
    replace_words,
)


def find_repeats_brute_force(rows, min_bytes):
    """Return a Counter of each row's (doc_id, repeated spans, bytes outside those spans)."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for row in sorted(
        set(rows), key=lambda r: (r[0] is None, r[0], hashlib.sha256(r[1]).digest())
    ):
        doc_id, data = row
        is_repeated = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                is_repeated[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~is_repeated].tobytes()
        results[row] = (
            doc_id,
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return Counter(results[row] for row in rows)


def collect_repeated_spans(docs, min_bytes, **limits):
    repeats_df = find_repeats(docs, min_bytes, **limits)
    rows = repeats_df.select(
        "doc_id", "repeats", bytes_outside_spans(F.col("repeats"))
    ).collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), retained_bytes)
        for doc_id, spans, retained_bytes in rows
    )


def test_handles_shared_passages_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    source = generate_text(300, "source")
    edge_cases = edge_case_documents(60_000)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(60, 300)]

    rows = [
        (
            doc_id,
            f"{sample_excerpt()}{generate_text(doc_id % 7, doc_id)}{sample_excerpt()}",
        )
        for doc_id in range(60)
    ]
    rows += [
        (-5, replace_words(source, 12, 0)),
        (70, "ab" * 400),
        (71, "x" * 100),
        (72, "x" * 101),
    ]
    rows += [
        (73, "y" * 99),
        (74, "y" * 99),
        (2**62, edge_cases[3][1][130_000:132_000]),
        (75, edge_cases[9][1]),
    ]
    rows += edge_cases
    rng.shuffle(rows)
    assert collect_repeated_spans(
        create_documents_df(spark, rows), 100
    ) == find_repeats_brute_force(rows, 100)


@pytest.mark.parametrize(("length", "max_bucket"), [(7, 2**20), (27, 200)])
def test_handles_repetitive_text_with_small_batches_and_skewed_buckets(
    spark, length, max_bucket
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    rng = random.Random(length)
    parts = list("abcd") if length < 10 else ["aaaa", "abab", "bbc"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 150))))
        for doc_id in range(40)
    ]
    actual = collect_repeated_spans(
        create_documents_df(session, rows), length, max_bucket=max_bucket
    )
    assert actual == find_repeats_brute_force(rows, length)


def test_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    passage = generate_text(40, "passage")
    # The characters around the passage share a first or last UTF-8 byte, so the repeat starts and ends mid-character.
    rows = [
        (1, f"é{passage}é"),
        (2, f"a ĩ{passage}è b"),
        (3, passage),
        (4, None),
        (None, ""),
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    deduplicated_df = remove_repeats(docs)
    assert {
        row.doc_id: (row.text, row.n_chars) for row in deduplicated_df.collect()
    } == {
        1: (rows[0][1], len(passage) + 2),
        2: ("a  b", 4),
        3: ("", 0),
        4: (None, None),
        None: ("", 0),
    }
    assert_input_columns_preserved(deduplicated_df, docs)


def test_empty_table_returns_no_rows(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []


def test_hash_collisions_do_not_merge_or_split_groups(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "GOLDEN_RATIO", np.uint64(0))
    keys = np.array([5, 7, 5, 9, 7], np.uint64)
    order, group_offsets = prefix_doubling._group_by_key([keys])
    assert keys[order].tolist() == [5, 5, 7, 7, 9] and group_offsets.tolist() == [
        0,
        2,
        4,
        5,
    ]
