"""Queries that run the corpus operators with production settings on a directory of standard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.contamination import find_leaks
from scorewright.llm.frames import raw_text
from scorewright.llm.languages import fit_languages, identify_languages
from scorewright.llm.lexicon_fit import fit_lexicon
from scorewright.llm.license_rules import RULES, Rule
from scorewright.llm.licenses import scan_licenses
from scorewright.llm.near_duplicates import group_near_duplicates
from scorewright.llm.neighbours import nearest_neighbours
from scorewright.llm.packing import pack
from scorewright.llm.pieces import tokenize_into_pieces
from scorewright.llm.repeats import bytes_outside_spans, find_repeats
from scorewright.llm.sharding import assign_shards, read_shards, write_shards
from scorewright.llm.tables import read_corpus_table
from scorewright.llm.token_counts import count_tokens
from scorewright.llm.tokens import read_tokenizer
from scorewright.llm.toxicity import Lexicon, score_toxicity
from scorewright.workspace import new_temp_path, repartition_for_parallelism

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARD_BYTES = 16 * 2**20
# Licence names that are always reported, even where other rules match the same position.
BASE_RULES = (
    Rule("mit", "mit license"),
    Rule("apache", "apache license"),
    Rule("gpl", "general public license"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, train_lexicon(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than a training sequence."""
    counts = count_tokens(
        _read_repartitioned_documents(spark, data_dir), read_tokenizer(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of ``BASE_RULES`` matches."""
    scanned_df = scan_licenses(
        _read_repartitioned_documents(spark, data_dir), BASE_RULES + RULES
    )
    base_detections = F.filter(
        "detections", lambda detection: detection["rule_no"] < len(BASE_RULES)
    )
    return scanned_df.withColumn("base", base_detections).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first) AS first_word",
        "array_max(base.first) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leaked items and their maximum coverage."""
    docs = _read_repartitioned_documents(spark, data_dir)
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return packed_pieces(_read_repartitioned_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each group of exact and near duplicates with its minimum id, and flag the other members."""
    grouped_df = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped_df.selectExpr(
        "doc_id", "class_id", "NOT doc_id <=> class_id AS is_duplicate"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats earlier text, and hash the remaining bytes."""
    repeats_df = find_repeats(read_corpus_table(spark, data_dir, "documents"))
    return repeats_df.select(
        "doc_id",
        F.octet_length(raw_text()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("repeats")), 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB, and return each document's shard assignment."""
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    output_path = new_temp_path(spark, "shards")
    write_shards(sharded_df, output_path)
    return read_shards(spark, output_path, sharded_df.schema).select(
        "doc_id", "shard", "n_bytes"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def train_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit a lexicon on the labels outside the held-out fold."""
    return fit_lexicon(docs, labels.filter(~_in_fold(1, of=3)))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each piece's placement in 1,024-token sequences, with the CRC-32 of its token ids."""
    pieces = tokenize_into_pieces(
        docs, read_tokenizer(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for operations expensive enough to justify repartitioning even a single file."""
    return repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``of``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
