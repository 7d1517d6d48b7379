"""Tests for the join and batch helpers shared by the corpus operators."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorewright.functions.joins import join_stored_facts
from scorewright.llm import frames
from scorewright.llm.arrays import rebatch_by_key
from scorewright.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    assert_input_columns_preserved,
    count_row_occurrences,
    create_documents_df,
)
from tests.support import get_executed_plan, make_df


@pytest.mark.parametrize("max_hot_groups", [1, 4])
def test_joins_lookup_too_large_to_broadcast(spark, monkeypatch, max_hot_groups):
    shuffle_join = partial(
        join_stored_facts, max_broadcast_bytes=1000, max_hot_groups=max_hot_groups
    )
    monkeypatch.setattr(frames, "join_stored_facts", shuffle_join)
    docs = create_documents_df(
        spark, [(1, "hot")] * 20 + [(2, "cold"), (3, "unknown"), (4, None)]
    )
    rows = [("hot", 20, [7]), ("cold", 1, [8] * 200), (None, 1, [9])]
    lookup_df = make_df(spark, rows, "key string, n bigint, spans array<int>")
    joined_df, lookup_col = frames.join_lookup(
        docs, {"key": F.col("text")}, lookup_df, "n"
    )

    assert "SortMergeJoin" in get_executed_plan(joined_df)
    first_span_df = joined_df.withColumn("found", F.col(lookup_col)["spans"][0])
    assert count_row_occurrences(first_span_df, "doc_id", "found") == {
        (1, 7): 20,
        (2, 8): 1,
        (3, None): 1,
        (4, 9): 1,
    }
    assert_input_columns_preserved(joined_df.drop(lookup_col), docs)


def test_replicates_rows_beyond_max_array_size(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_ARRAY_OF_COPIES", 3)
    df = spark.range(1, 9).withColumn("copies", F.col("id"))
    assert count_row_occurrences(frames.replicate_rows(df, "copies"), "id") == {
        (n,): n for n in range(1, 9)
    }


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [2], [2, 3, 4], [5, 5])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 3], [4], [5, 5]]


def test_invalid_utf8_is_treated_as_separator(spark):
    # The bytes between the two words are deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, 'idiot' || string(x'FFC3') || 'idiot' AS text"
    )
    assert score_toxicity(docs).first().predicted == 1
