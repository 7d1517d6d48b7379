"""Tests for packing against sequential best-fit decreasing, and the text-to-sequence round trip."""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorewright.llm.packing import pack
from scorewright.llm.pieces import tokenize_into_pieces, assemble_sequences
from scorewright.llm.queries import TOKENIZER_FILE
from scorewright.llm.tokens import read_tokenizer
from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import make_df

RNG = np.random.default_rng(0)


def make_pieces_df(spark, lengths):
    pieces = make_df(spark, enumerate(lengths), "id bigint, length bigint")
    return pieces.coalesce(3).selectExpr("*", "'mine' AS serial", "'old' AS offset")


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


@pytest.mark.parametrize(
    "lengths",
    [
        RNG.integers(1, 129, 3000).tolist(),
        (RNG.lognormal(3, 1, 3000).astype(int) % 128 + 1).tolist(),
        [1] * 5000 + [70] * 30,
        [64] * 101,
    ],
    ids=["uniform", "mostly short", "tiny beside large", "all equal"],
)
def test_packs_all_pieces_with_sequence_count_close_to_best_fit(spark, lengths):
    rows = pack(make_pieces_df(spark, lengths), 128).collect()
    assert sorted(row[:3] for row in rows) == [
        (*piece, "mine") for piece in enumerate(lengths)
    ]
    assert_contiguous_packing(rows, 128)
    assert len(
        {row.sequence_id for row in rows}
    ) <= 1.01 * count_best_fit_decreasing_bins(lengths, 128)


def test_assigns_pieces_to_best_fit_bin_longest_first(spark):
    rows = pack(make_pieces_df(spark, [60, 70, 80, 30, 29, 15]), 100).collect()
    assert {row.length: row.offset for row in rows if row.offset} == {
        30: 70,
        29: 60,
        15: 80,
    }


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack(make_pieces_df(spark, [5, length]), 100)


def test_sequences_preserve_document_token_ids(spark):
    tokenizer_json = read_tokenizer(TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    docs = [
        *edge_case_documents(),
        *((n_words, " the" * n_words) for n_words in (255, 256, 511)),
    ]
    packed_df = pack(
        tokenize_into_pieces(
            create_documents_df(spark, docs), tokenizer_json, 256, end_id=2
        ),
        256,
    )
    rows = packed_df.collect()
    assert_contiguous_packing(rows, 256)

    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 256 + 1, len(token_ids) + 1, 256),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, token_ids[start:end].tobytes()] += 1
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (*row[:3], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    )
    assert (
        pack(
            tokenize_into_pieces(
                create_documents_df(spark, []), tokenizer_json, 256, end_id=2
            ),
            256,
        ).collect()
        == []
    )
