"""Tests for the named corpus queries on the standard tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from scorewright.llm import queries
from scorewright.llm.queries_sql import BASE_LICENSE_POSITIONS_SQL
from scorewright.llm.tokens import read_tokenizer
from scorewright.sources.tables import table_path
from tests.llm.test_repeats import find_repeats_brute_force
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def docs(small_tables):
    return pd.read_parquet(table_path(small_tables, "documents"))


@pytest.fixture(scope="module")
def ids_by_document(docs):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(docs.text.tolist(), add_special_tokens=False)
    return dict(zip(docs.doc_id, (encoding.ids for encoding in encodings)))


def join_with_documents(result, docs):
    rows = result.toPandas()
    assert sorted(rows.doc_id) == sorted(docs.doc_id)
    return rows.merge(docs)


def assign_folds(rows, n_folds):
    return rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_predicts_held_out_toxicity_labels(spark, tables):
    rows = queries.toxicity_scores(spark, tables).toPandas()
    assert (rows.held_out == (assign_folds(rows, 3) == 1)).all()
    held_out = rows[rows.held_out].merge(pd.read_parquet(table_path(tables, "labels")))
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert (
        true_positives >= 0.8 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )


def test_predicts_held_out_languages(spark, small_tables, docs):
    rows = join_with_documents(queries.document_languages(spark, small_tables), docs)
    assert (rows.held_out == (assign_folds(rows, 4) == 2)).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.95


def test_token_counts(spark, small_tables, docs, ids_by_document):
    for row in join_with_documents(
        queries.token_counts(spark, small_tables), docs
    ).itertuples():
        count = len(ids_by_document[row.doc_id])
        assert (row.n_tokens, row.over_limit) == (count, count > 1024)


def test_packed_piece_checksums_match_token_ids(spark, small_tables, ids_by_document):
    rows = queries.packed_sequences(spark, small_tables).toPandas()
    assert rows.length.sum() == sum(
        len(token_ids) + 1 for token_ids in ids_by_document.values()
    )
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / 1024
    for row in rows.itertuples():
        token_ids = [*ids_by_document[row.doc_id], 2][
            row.start : row.start + row.length
        ]
        assert row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_base_licenses_match_reference_sql(spark, tables):
    findings = queries.license_findings(spark, tables).toArrow()
    assert_same_table(
        findings.drop(["labels", "score"]), run_sql(tables, BASE_LICENSE_POSITIONS_SQL)
    )
    for row in findings.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}


def test_flags_documents_containing_benchmark_items(spark, small_tables, docs):
    items = pd.read_parquet(table_path(small_tables, "benchmark"))
    rows = join_with_documents(queries.benchmark_leaks(spark, small_tables), docs)
    for row in rows.itertuples():
        exact_match_ids = items.item_id[items.text.map(row.text.__contains__)]
        assert set(map(str, exact_match_ids)) <= set(row.items.split(","))
    assert 0 < rows.contaminated.mean() < 0.1


def test_exact_duplicates_are_in_same_cluster(spark, small_tables, docs):
    rows = join_with_documents(
        queries.near_duplicate_classes(spark, small_tables), docs
    )
    assert (rows.groupby("text").class_id.nunique() == 1).all()
    assert (rows.groupby("class_id").doc_id.transform("min") == rows.class_id).all()
    assert rows.class_id.nunique() > 0.9 * docs.text.nunique()


def test_repeated_passages(spark, small_tables, docs):
    sizes = dict(zip(docs.doc_id, docs.text.str.encode("utf-8").str.len()))
    assert sorted(queries.repeated_passages(spark, small_tables).collect()) == sorted(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in find_repeats_brute_force(
            zip(docs.doc_id, docs.text), 100
        )
    )


def test_assigns_every_document_to_a_shard(spark, small_tables, docs):
    rows = join_with_documents(queries.document_shards(spark, small_tables), docs)
    assert rows.groupby("shard").n_bytes.sum().max() <= queries.SHARD_BYTES


def test_neighbour_recall_for_every_twentieth_embedding(spark, small_tables):
    embeddings = pd.read_parquet(table_path(small_tables, "embeddings"))
    vectors = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    ground_truth = {
        (ids[i], ids[j]) for i in query_indices for j in np.argsort(-scores[i])[:20]
    }
    rows = queries.embedding_neighbours(spark, small_tables).collect()
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
