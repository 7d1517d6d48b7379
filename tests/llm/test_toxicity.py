"""Toxicity scores. The insults are made up for the tests."""

from collections import Counter

import pytest

from scorewright.llm.lexicon_fit import fit_lexicon
from scorewright.llm.toxicity import (
    PRIOR_WORDS,
    Lexicon,
    term_density,
    drop_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    count_row_occurrences,
    create_documents_df,
    edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import get_executed_plan, make_df

LEXICON = Lexicon(
    {"idiot": 1.0, "loser*": 0.5, "trash": 0.25, "stupid": 2.0, "shut up": 4.0},
    exceptions=["idiot proof", "take out the trash"],
)
EXPECTED_WEIGHTS = {
    "You IDIOT!!": 1,
    "idiot idiot,idiot": 3,
    "1d10t": 1,
    "іdіоt": 1,
    "ｉｄｉｏｔ": 1,
    "id​iot": 1,
    "id!ot": 1,
    "@idiot$$$": 1,
    "$tupid tr@sh": 2.25,
    "1osers": 0.5,
    "shut\n  up": 4,
    "idiotic closer": 0,
    "an idiot-proof plan, idiot": 1,
    "take out the trash": 0,
    "shut": 0,
    "up": 0,
}


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


def test_matches_obfuscated_terms_and_ignores_exception_phrases(spark):
    docs = (
        create_documents_df(spark, enumerate(EXPECTED_WEIGHTS))
        .selectExpr("text")
        .coalesce(1)
    )
    densities = dict(docs.select("text", term_density(LEXICON)).collect())
    assert densities["You IDIOT!!"] == 1 / (2 + PRIOR_WORDS)
    weights = {text: density * PRIOR_WORDS for text, density in densities.items()}
    assert weights == pytest.approx(EXPECTED_WEIGHTS, rel=0.08)


def test_scores_edge_case_rows_independently_without_shuffle(spark):
    toxic_suffix_row = (1, generate_text(100_000, 1) + " idiot" * 3000)
    low_density_row = (2, generate_text(5000, 2) + " idiot idiot")
    clean_rows = [*edge_case_documents(), low_density_row]
    docs = create_documents_df(spark, [*clean_rows, toxic_suffix_row, toxic_suffix_row])
    scored_df = score_toxicity(docs.withColumnRenamed("n", "score"), LEXICON).drop(
        "text"
    )

    rows = scored_df.collect()
    assert Counter(row.doc_id for row in rows if row.score > 0) == {1: 2, 2: 1}
    assert all(row.predicted == (row.score >= 0.7) == (row.doc_id == 1) for row in rows)
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("compute(") == 1
    )
    assert count_row_occurrences(
        drop_toxic(docs, LEXICON), "doc_id", "text"
    ) == Counter(clean_rows)
    assert_input_columns_preserved(drop_toxic(docs, LEXICON), docs)


def test_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    def make_text(doc_id):
        toxic_suffix = f" grok{'aeiou'[doc_id % 5]}l snarf" if doc_id % 7 == 0 else ""
        return generate_text(60, doc_id) + toxic_suffix

    near_duplicates = [(1000 + i, replace_words(make_text(0), 1, i)) for i in range(60)]
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (9000, 1),
        (9001, 0),
        (9004, 0),
        (9004, 0),
        (9005, None),
        (1, 1),
    ]
    docs = create_documents_df(spark, rows + near_duplicates + edge_case_documents(10))
    labels_df = make_labels_df(
        spark,
        [*labels, *edge_case_labels, *((doc_id, 1) for doc_id, _ in near_duplicates)],
    )

    lexicon = fit_lexicon(docs, labels_df, Lexicon({}))
    assert {"snarf", "grok*"} <= lexicon.terms.keys()
    assert all(term.startswith(("snar", "grok")) for term in lexicon.terms)
    holdout_rows = score_toxicity(
        docs.filter("doc_id BETWEEN 400 AND 599"), lexicon
    ).collect()
    assert all(row.predicted == (row.doc_id % 7 == 0) for row in holdout_rows)


def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark):
    docs = create_documents_df(spark, [(1, "idiot")])
    assert fit_lexicon(docs, make_labels_df(spark, [(1, 1)]), LEXICON) == LEXICON
    assert fit_lexicon(docs.limit(0), make_labels_df(spark, []), LEXICON) == LEXICON
    assert score_toxicity(create_documents_df(spark, [])).collect() == []
    assert score_toxicity(docs, Lexicon({}, [])).first().score == 0
