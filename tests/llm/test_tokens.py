"""Test token IDs and counts against the tokenizers and sentencepiece libraries."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Metaspace

from scorewright.llm import tokens
from scorewright.llm.queries import TOKENIZER_FILE
from scorewright.llm.token_counts import _is_frequent, count_tokens
from scorewright.llm.tokens import BatchTokenizer, read_tokenizer
from tests.llm.corpus import (
    count_row_occurrences,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.support import make_df

OTHER_TOKENIZER_FILES = ["word_bpe_49k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    *"' \n\t\r\x1c\x85\xa0　sStdm1½é漢!.<|",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(definition):
    reference_tokenizer = Tokenizer.from_str(definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def test_token_ids_match_reference(definition, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_PRE_TOKENS", 500)
    tokenizer = BatchTokenizer(definition)

    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
    @example(["it'", "s", "we'll'd've 's !'s\n's", "a  ", " b"])
    @example(["<|endoftext", "|> <|endoftext|>'s"])
    @settings(max_examples=500, deadline=None, database=None)
    def assert_ids_match(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == library_ids(text)

    assert_ids_match()


@pytest.mark.parametrize("max_frequent", [0, 300, 10**6])
def test_token_counts_are_exact_for_any_skew_join_split(
    spark, definition, library_ids, max_frequent
):
    rows = [(doc_id, generate_text(80, doc_id)) for doc_id in range(30)]
    rows += [
        *edge_case_documents(),
        (40, "".join(EDGE_CASE_FRAGMENTS)),
        (41, "x" * 5000),
        *[(42, "hot hot")] * 20,
    ]
    counts = count_tokens(create_documents_df(spark, rows), definition, max_frequent)
    assert count_row_occurrences(counts, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    )


def test_long_common_pre_token_is_classified_as_frequent(spark):
    rows = [("=" * 80, 10**6), (" the", 10**7), (" rare", 3), ("x" * 10**4, 50)]
    vocabulary = make_df(spark, rows, "pre_token string, uses bigint")
    assert sorted(vocabulary.filter(_is_frequent(vocabulary, 4)).collect()) == sorted(
        rows[:2]
    )


def test_empty_table_has_no_token_counts(spark, definition):
    assert count_tokens(create_documents_df(spark, []), definition).collect() == []


def load_reference_encoder(file):
    definition = read_tokenizer(file)
    if file.endswith(".model"):
        return SentencePieceProcessor(model_proto=definition).encode
    reference_tokenizer = Tokenizer.from_str(definition)
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", OTHER_TOKENIZER_FILES)
def test_token_ids_match_reference_for_other_tokenizers(file):
    tokenizer = BatchTokenizer(read_tokenizer(file))
    reference_encode = load_reference_encoder(file)

    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
    @example(
        [
            "",
            " ",
            "  a  b\n c \u2581x ",
            "<s>a",
            "A<|endoftext|>B <|ENDOFTEXT|>",
            "e\u0301",
        ]
    )
    @settings(max_examples=500, deadline=None, database=None)
    def assert_ids_match(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == reference_encode(text)

    assert_ids_match()


@pytest.mark.parametrize("file", OTHER_TOKENIZER_FILES)
def test_token_counts_match_reference_for_other_tokenizers(spark, file):
    rows = [*edge_case_documents(20_000), (1, "".join(EDGE_CASE_FRAGMENTS))]
    reference_encode = load_reference_encoder(file)
    counts = count_tokens(
        create_documents_df(spark, rows), read_tokenizer(file), max_frequent=300
    )
    assert count_row_occurrences(counts, "doc_id", "n_tokens") == Counter(
        (doc_id, len(reference_encode(text or ""))) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "split", [None, Metaspace(prepend_scheme="first")], ids=["none", "first"]
)
def test_rejects_tokenizer_without_independent_pre_tokens(definition, split, tmp_path):
    modified_tokenizer = Tokenizer.from_str(definition)
    modified_tokenizer.pre_tokenizer = split
    modified_tokenizer.save(str(tmp_path / "altered.json"))
    with pytest.raises(ValueError, match="each word alone"):
        read_tokenizer("altered.json", str(tmp_path))
    with pytest.raises(ValueError, match="neither a .json nor a .model"):
        read_tokenizer("byte_bpe_50k.tiktoken")
