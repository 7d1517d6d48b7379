"""Toxicity lexicon expansion and threshold tuning from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.arrays import blocks, term_frequencies, mix64
from scorewright.llm.frames import (
    bounded_sample,
    doc_id,
    map_texts,
    text_digest,
    valid_text,
)
from scorewright.llm.letters import normalise_texts, shingle_hashes
from scorewright.llm.toxicity import Lexicon, term_density, deobfuscate
from scorewright.workspace import Scratch

MAX_EXAMPLES = 200_000
MAX_LEARNED_TERMS = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Distinct letters that must follow a stem in toxic texts, so "pathetic" alone cannot yield "path*".
MIN_BRANCHES = 3
# A term is learned if its association with the toxic class has a p-value below exp(-MIN_EVIDENCE)
# and its weight, which ranges from 0 for a neutral term to 1, is at least MIN_WEIGHT.
MIN_EVIDENCE = 10.0
MIN_WEIGHT = 0.6
CLUSTER_HASHES = 4
CLUSTER_SHINGLE_WORDS = 5
BINS_PER_DOUBLING = 8
COUNTING_BYTES = 2**21


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_LEARNED_TERMS,
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems that predict toxicity, and tune its threshold.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Fitting uses at most ``max_examples`` labelled
    ids, sampled by hash, and learns at most ``max_terms`` terms. Null ids, labels other than 0 and
    1, and ids with conflicting labels are ignored; duplicate ids are counted once. If either class
    is missing, ``base_lexicon`` is returned unchanged.
    """
    with Scratch(docs.sparkSession, "lexicon") as scratch:
        texts = scratch.table(_sample_labelled_texts(docs, labels, max_examples))
        weights = scratch.table(_downweight_near_duplicates(texts))
        class_bytes = dict(
            weights.groupBy("toxic").agg(F.sum(F.expr("share * n_bytes"))).collect()
        )
        if not (class_bytes.get(0) and class_bytes.get(1)):
            return base_lexicon
        examples = texts.join(F.broadcast(weights.select("doc_id", "share")), "doc_id")
        learned = _select_discriminative_terms(
            examples, class_bytes[1] / sum(class_bytes.values()), max_terms
        )
        lexicon = replace(base_lexicon, terms={**base_lexicon.terms, **learned})
        return replace(lexicon, reject_density=_best_threshold(texts, lexicon))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("highest"))
        .filter("toxic = highest")
        .drop("highest")
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", max_examples, valid_labels.count()
    )
    return (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min_by(valid_text(), text_digest()).alias("text"))
    )


def _downweight_near_duplicates(texts: DataFrame) -> DataFrame:
    """Weight each text by the inverse size of its near-duplicate cluster.

    Otherwise, every word of a heavily duplicated text would appear discriminative. A cluster is
    identified by a shared MinHash value, and is no larger than the bounded sample.
    """

    def compute_minhashes(batch: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(normalise_texts(batch), CLUSTER_SHINGLE_WORDS)
        signatures = np.zeros((len(batch), CLUSTER_HASHES), np.int64)
        nonempty = np.flatnonzero(np.diff(offsets))
        for hash_index in range(CLUSTER_HASHES):
            hashes = mix64(hashes)
            signatures[nonempty, hash_index] = np.minimum.reduceat(
                hashes.view(np.int64), offsets[nonempty]
            )
        return pa.FixedSizeListArray.from_arrays(
            signatures.ravel(), CLUSTER_HASHES
        ).cast(pa.list_(pa.int64()))

    cluster_id = F.explode(map_texts(lambda: compute_minhashes, "array<long>")).alias(
        "family"
    )
    return (
        texts.select(
            "doc_id", "toxic", F.octet_length("text").alias("n_bytes"), cluster_id
        )
        .withColumn("members", F.count("*").over(Window.partitionBy("family", "toxic")))
        .groupBy("doc_id", "toxic", "n_bytes")
        .agg((1 / F.max("members")).alias("share"))
    )


def _weighted_word_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency in the toxic and clean examples."""
    for block in blocks(batches, "text", COUNTING_BYTES):
        words = pc.split_pattern(deobfuscate(block["text"]).strings(), " ")
        vocabulary, row, word_index, _ = term_frequencies(
            words.values, words.offsets.to_numpy()
        )
        weight = block["share"].to_numpy()
        toxic = block["toxic"].to_numpy()
        yield pa.record_batch(
            {
                "word": vocabulary,
                "toxic": np.bincount(word_index, (weight * toxic)[row]),
                "clean": np.bincount(word_index, (weight * (1 - toxic))[row]),
            }
        )


def _select_discriminative_terms(
    examples: DataFrame, prior: float, max_terms: int
) -> dict[str, float]:
    """Return the weights of words and stems that are strongly overrepresented in toxic examples.

    The baseline, ``prior``, is the fraction of all text that comes from toxic examples.
    """
    sums = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = (
        f"left(word, {n}) || '*', substring(word, {n + 1}, 1)" for n in STEM_LENGTHS
    )
    terms = f"stack({len(STEM_LENGTHS) + 1}, word, ' ', {', '.join(stems)}) AS (term, next_letter)"
    toxic, clean = F.col("toxic"), F.col("clean")
    total = toxic + clean
    log_likelihood_ratio = toxic * F.log(toxic / (total * prior)) + F.coalesce(
        clean * F.log(clean / (total * (1 - prior))), F.lit(0.0)
    )
    weight = ((toxic + prior) / (total + 1) - prior) / (1 - prior)
    return dict(
        examples.mapInArrow(
            _weighted_word_counts, "word string, toxic double, clean double"
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(*sums)
        .selectExpr("toxic", "clean", terms)
        .filter("next_letter != ''")
        .groupBy("term", "next_letter")
        .agg(*sums)
        .groupBy("term")
        .agg(*sums, F.count_if(toxic > clean).alias("branches"))
        .filter(~F.col("term").endswith("*") | (F.col("branches") >= MIN_BRANCHES))
        .filter((weight >= MIN_WEIGHT) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", F.round(weight, 4))
        .take(max_terms)
    )


def _best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that minimises classification error, taking the median of ties."""
    density_bin = F.floor(F.log2(term_density(lexicon)) * BINS_PER_DOUBLING).alias(
        "level"
    )
    signed_labels = examples.select(density_bin, F.expr("2 * toxic - 1 AS vote"))
    net_counts = dict(signed_labels.groupBy("level").sum("vote").collect())
    net_counts.pop(None, None)
    if not net_counts:
        return lexicon.reject_density
    bins = np.arange(min(net_counts) - BINS_PER_DOUBLING, max(net_counts) + 2)
    errors = np.cumsum([net_counts.get(density_bin - 1, 0) for density_bin in bins])
    best_bins = bins[errors == errors.min()]
    return float(2 ** (best_bins[len(best_bins) // 2] / BINS_PER_DOUBLING))
