"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

SYLLABLES = (
    "ba be co da en fi go hu in jo ka lo mi ne or pa qu ra si tu ve wo xa yo zé".split()
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "address block bucket bytes count digest first gap group_digest id key label length n "
    "n_rows prefix rank root serial share size spans start toxic weight words odd.name"
).split()


def generate_text(n_words: int, seed: object, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic random text. Different seeds share no long passages."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, n_changes: int, seed: object) -> str:
    """Return the text with `n_changes` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents(long_words: int = 150_000) -> list[Document]:
    """Return nulls, empty and very long texts, and duplicate rows and ids. Ids start at 9000."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t?! "),
        (9003, generate_text(long_words, "long")),
        (9004, generate_text(40, "twice")),
        (9004, generate_text(40, "twice")),
        (9005, generate_text(40, "one")),
        (9005, generate_text(50, "other")),
        (9006, "\x00﻿😀 İK  漢字\U0010ffff"),
        (None, generate_text(30, "nameless")),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with up to three partitions and add `CONFLICTING_COLUMNS`."""
    docs = make_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_input_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    """Assert that the result keeps the input schema and the values of `CONFLICTING_COLUMNS`."""
    assert result.dtypes == docs.dtypes
    assert {
        row[name]
        for row in result.drop("text").collect()
        for name in CONFLICTING_COLUMNS
    } <= {"mine"}


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))
