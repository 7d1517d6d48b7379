"""Language identification. The languages are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.llm.languages import (
    count_phrases,
    fit_languages,
    identify_languages,
    suffix_automaton,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    edge_case_documents,
    generate_text,
)

LANGUAGES = {
    "plain": SYLLABLES,
    "mirrored": [syllable[::-1] for syllable in SYLLABLES],
    "cyrillic": "да не ко ра ми лу".split(),
}


def count_greedy_phrases(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrase_counts_match_greedy_longest_match_parsing():
    rng = random.Random(0)
    for size in (1, 2, 30, 500):
        sample = bytes(rng.choices(b"abc", k=size))
        texts = [bytes(rng.choices(b"aaabbbcccd", k=60)) for _ in range(50)]
        byte_matrix = np.array([list(text) for text in texts], np.uint8).T
        counts = count_phrases(byte_matrix, suffix_automaton(sample))
        assert counts.tolist() == [count_greedy_phrases(text, sample) for text in texts]


def test_classifies_held_out_texts_and_edge_cases(spark):
    names = list(LANGUAGES)
    rows = [
        (doc_id, generate_text(30, doc_id, LANGUAGES[names[doc_id % 3]]))
        for doc_id in range(300)
    ]
    mostly_mirrored = (
        400,
        generate_text(500, 0) + " " + generate_text(5000, 1, LANGUAGES["mirrored"]),
    )
    docs = create_documents_df(
        spark, [*rows, *edge_case_documents(), mostly_mirrored, (401, "12 ½ ́")]
    )
    label = F.when(F.col("doc_id") < 150, F.lit(names)[F.col("doc_id") % 3])
    docs = docs.withColumn(
        "lang", label.when(F.col("doc_id").isin(9000, 9002), "letterless")
    )

    automata = fit_languages(docs)
    assert [automaton.language for automaton in automata] == sorted(names)
    result = identify_languages(
        docs.withColumnRenamed("n", "score"), automata
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row.doc_id for row in docs.collect()
    )
    predictions = {row.doc_id: row.lang_pred for row in result}
    assert all(predictions[doc_id] == names[doc_id % 3] for doc_id in range(150, 300))
    assert (predictions[400], predictions[9003]) == ("mirrored", "plain")
    undetermined = {doc_id for doc_id in predictions if predictions[doc_id] == "und"}
    assert undetermined == {401, 9000, 9001, 9002, None}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in result
    )


def test_limits_sample_size_and_breaks_ties_alphabetically(spark):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(100, doc_id)) for doc_id in range(40)]
    )
    training_df = docs.withColumn("lang", F.explode(F.lit(["b", "a"])))
    automata = fit_languages(training_df, sample_chars=1024)
    assert all(500 < automaton.sample_bytes < 1100 for automaton in automata)
    assert identify_languages(docs, automata).select("lang_pred", "score").first() == (
        "a",
        0.5,
    )
    with pytest.raises(ValueError, match="too small for 2 languages"):
        fit_languages(training_df, max_total_chars=300)


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, []).withColumn("lang", F.lit("a"))
    assert fit_languages(empty_df) == []
    assert identify_languages(empty_df, []).collect() == []
    assert (
        identify_languages(create_documents_df(spark, [(1, "word")]), [])
        .first()
        .lang_pred
        == "und"
    )
