"""Tests for benchmark contamination detection against a brute-force edit-distance reference."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from scorewright.llm import contamination
from scorewright.llm.contamination import MatchSettings, drop_contaminated, find_leaks
from tests.llm.corpus import (
    assert_input_columns_preserved,
    count_row_occurrences,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, make_df

MATCHING = MatchSettings()


def create_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def min_edit_distance(passage, text):
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def brute_force_matches(text, items):
    for item_id, item in items:
        width = min(len(item), MATCHING.passage_chars)
        starts = {*range(0, len(item) - width, MATCHING.stride), len(item) - width}
        distances = np.array(
            [
                min_edit_distance(item[start : start + width], f" {text} ")
                for start in starts
            ]
        )
        is_match = distances <= MATCHING.edit_budget(width)
        if is_match.any():
            yield item_id, is_match.mean(), distances.min()


def corrupt_text(text, n_edits, rng):
    """Apply `n_edits` random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("in_small_parts", [False, True])
def test_finds_all_matches_within_edit_budget(spark, monkeypatch, in_small_parts):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(n_words, item_id))
        for item_id, n_words in enumerate([7, 13, 16, 30])
    ]
    texts = [
        f"{generate_text(n % 3 * 6, -n)} {corrupt_text(items[n % 4][1], n // 4, rng)} "
        + generate_text(n % 2 * 9, n / 2)
        for n in range(100)
    ]
    texts = [
        " ".join(text.split()) for text in [*texts, items[1][1][:40], items[1][1][40:]]
    ]
    settings = MATCHING
    if in_small_parts:
        settings = replace(MATCHING, index_chars=100)
        monkeypatch.setattr(contamination, "MAX_HITS_AT_ONCE", 50)
        monkeypatch.setattr(contamination, "MAX_ALIGNMENTS_AT_ONCE", 7)

    result = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        settings,
    )
    leaks = [[*map(tuple, row.leaks)] for row in result.orderBy("doc_id").collect()]
    assert leaks == [list(brute_force_matches(text, items)) for text in texts]
    assert 30 < sum(map(bool, leaks)) < 80


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(25, "item")
    contaminated_rows = [
        (1, generate_text(150_000, 1) + "\n" + item.upper().replace(" ", ",  ")),
        (2, "a" * 9000),
    ]
    contaminated_rows += [(None, item), (3, item), (3, item)]
    clean_rows = [*edge_case_documents(), (4, "too short")]
    items = [(1, item), (1, item), (None, item), (2, None), (3, "")]
    items += [(4, "too short"), (5, "a" * 90)]
    docs = create_documents_df(spark, clean_rows + contaminated_rows)
    benchmark = create_benchmark_df(spark, items)

    flagged_rows = find_leaks(docs, benchmark).filter("contaminated").collect()
    assert Counter(
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in flagged_rows
    ) == {
        (1, None, 1): 1,
        (2, 5): 1,
        (None, None, 1): 1,
        (3, None, 1): 2,
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert count_row_occurrences(clean_df, "doc_id", "text") == Counter(clean_rows)
    assert_input_columns_preserved(clean_df, docs)
    plan = get_executed_plan(find_leaks(docs, benchmark))
    assert "Exchange" not in plan and plan.count("compute(") == 1


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, generate_text(30, 0))])
    assert find_leaks(docs, create_benchmark_df(spark, [])).first().leaks == []
    assert (
        find_leaks(
            docs.limit(0), create_benchmark_df(spark, [(1, generate_text(30, 0))])
        ).collect()
        == []
    )


def test_rejects_error_rate_too_high_for_candidate_filter():
    with pytest.raises(ValueError, match="error rates below"):
        MatchSettings(error_rate=0.2)
