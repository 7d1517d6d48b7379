"""Tests for the corpus pipeline on known cases, edge cases and empty input. Insults are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from scorewright.sources.tables import table_path
from scorewright.workspace import materialize_as_parquet
from tests.llm.corpus import (
    assert_input_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import make_df

PASSAGE = generate_text(60, "passage")
ITEM = generate_text(30, "item")
SAMPLE_DOCS = [
    (1, generate_text(200, 1)),
    (2, generate_text(50, 2) + " idiot m0r0n"),
    (3, generate_text(200, 1)),
    (4, replace_words(generate_text(200, 1), 1, 0)),
    (5, f"{generate_text(100, 5)}\n{PASSAGE}"),
    (6, f"{generate_text(100, 6)}\t{PASSAGE}"),
    (7, f"{generate_text(100, 7)} {ITEM}"),
]


def write_tables(spark, data_dir, rows):
    labels = make_df(spark, [(None, None), (1, None)], "doc_id bigint, toxic int")
    benchmark = make_df(spark, [(1, ITEM), (None, None)], "item_id bigint, text string")
    docs = create_documents_df(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    for name, df in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        df.write.parquet(table_path(data_dir, name))
    return docs


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    docs = input_df = write_tables(
        spark, str(tmp_path), SAMPLE_DOCS + edge_case_documents()
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    dropped_by_stage = {}
    for name, stage in cleaning_stages:
        counts_before = Counter(row.doc_id for row in docs.select("doc_id").collect())
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)), name)
        assert_input_columns_preserved(docs, input_df)
        dropped_by_stage[name] = counts_before - Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert dropped_by_stage == {
        "toxicity": {2: 1},
        "near_dedup": {3: 1, 4: 1, 9001: 1, 9004: 1, None: 1},
        "suffix_dedup": {},
        "decontamination": {7: 1},
    }
    clean_rows = {(row.doc_id, row.text) for row in docs.collect()}
    assert clean_rows - {*SAMPLE_DOCS, *edge_case_documents()} == {
        (6, f"{generate_text(100, 6)}\t")
    }
    first_pieces = (
        packing_stage(spark, docs, str(tmp_path)).filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in clean_rows
    )


def test_empty_corpus_completes_and_cleans_up_intermediate_files(
    spark, tmp_path, scratch_files
):
    write_tables(spark, str(tmp_path), [])
    files_before = scratch_files()
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "sequence_id" in result.columns
    assert len({file.parent for file in scratch_files() - files_before}) == 1
