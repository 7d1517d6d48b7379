"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage;
``sf_dir`` provides the ``labels`` and ``benchmark`` tables. All stages but the last preserve their
input columns, regardless of name. Every stage accepts nulls in any column, duplicate rows and texts
of any length, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.llm.contamination import drop_contaminated
from scorewright.llm.near_duplicates import drop_near_duplicates
from scorewright.llm.queries import packed_pieces, train_lexicon
from scorewright.llm.repeats import remove_repeats
from scorewright.llm.tables import read_corpus_table
from scorewright.llm.toxicity import drop_toxic
from scorewright.workspace import Scratch, new_temp_path, scratch_released


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_toxic(
        docs, train_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100 bytes or more. Keep all rows, including nulls."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields only the end token."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            with scratch_released():
                docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        output_path = new_temp_path(spark, last_name)
        with scratch_released():
            last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
