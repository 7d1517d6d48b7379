"""Count tokens per document without materializing its token ids.

The subword count of each distinct pre-token in the corpus is computed once. That table is joined to
each document's pre-token frequencies, and the products are summed.

Word frequencies are heavily skewed, so the join is split in two. A bounded number of the most
frequent pre-tokens are broadcast for a map-side join. Only the long tail, which has no hot keys,
goes through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import blocks, term_frequencies
from scorewright.llm.frames import doc_id, raw_text, replicate_rows, valid_text
from scorewright.llm.tokens import BatchTokenizer, lookup_indices
from scorewright.llm.vocabularies import TokenizerDefinition
from scorewright.workspace import materialize_as_parquet

MAX_FREQUENT = 2**20
# A pre-token uses one slot of the broadcast budget per SLOT_BYTES bytes, rounded up.
SLOT_BYTES = 32
COUNT_BATCH_BYTES = 2**23
JOIN_BATCH_BYTES = 2**22

_DOCUMENT_COLUMNS = ("doc_id", "text_hash")
_PARTIAL_COUNTS_SCHEMA = (
    "doc_id long, text_hash long, pre_token string, n long, n_bytes long"
)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerDefinition, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row.

    ``tokenizer`` comes from ``read_tokenizer``. ``max_frequent`` limits how many pre-tokens are
    broadcast and does not affect the counts. Null text is treated as empty and has no tokens. Rows
    with null or duplicate ids are counted individually, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(tokenizer)
    vocabulary = materialize_as_parquet(
        docs.select(valid_text().alias("text"))
        .mapInArrow(
            partial(_count_pre_tokens, definition), "pre_token string, uses long"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_count_pieces, definition),
            "pre_token string, uses long, pieces int",
        ),
        "pre-tokens",
    )
    is_frequent = _is_frequent(vocabulary, max_frequent)
    frequent = sc.broadcast(vocabulary.filter(is_frequent).drop("uses").toArrow())

    partial_counts = docs.select(
        doc_id(),
        F.xxhash64(raw_text()).alias("text_hash"),
        F.octet_length(raw_text()).cast("long").alias("n_bytes"),
        valid_text().alias("text"),
    ).mapInArrow(partial(_join_frequent, definition, frequent), _PARTIAL_COUNTS_SCHEMA)
    # To avoid null-key skew, subtotal rows get a per-document join key that matches no pre-token.
    join_key = F.coalesce(
        "pre_token", F.concat_ws(" ", F.lit("subtotal"), *_DOCUMENT_COLUMNS)
    )
    totals = (
        partial_counts.withColumn("pre_token", join_key)
        .join(vocabulary.filter(~is_frequent), "pre_token", "left")
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(n * coalesce(pieces, 1)) DIV count(n_bytes)").alias("n_tokens"),
            F.count("n_bytes").alias("copies"),
        )
    )
    return replicate_rows(totals, "copies").drop("text_hash")


def _is_frequent(vocabulary: DataFrame, max_frequent: int) -> Column:
    """Build a predicate for the pre-tokens to broadcast, within ``max_frequent`` slots.

    Pre-tokens are ranked by occurrences per slot. A long one, such as a horizontal rule, still
    qualifies if it is frequent enough, so it does not become a hot key.
    """
    slots = F.ceil(F.octet_length("pre_token") / SLOT_BYTES)
    frequency_bucket = F.floor(4 * F.log2(F.col("uses") / slots))
    used_slots = 0
    for bucket, n_slots in sorted(
        vocabulary.groupBy(frequency_bucket).agg(F.sum(slots)).collect()
    )[::-1]:
        used_slots += n_slots
        if used_slots > max_frequent:
            return frequency_bucket > bucket
    return F.lit(True)


def _count_pre_tokens(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(definition.value)
    for batch in blocks(batches, "text", COUNT_BATCH_BYTES):
        pre_tokens, _ = tokenizer.pre_tokens(batch["text"])
        yield pa.record_batch(
            pre_tokens.value_counts().flatten(), ["pre_token", "uses"]
        )


def _count_pieces(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(definition.value)
    for batch in batches:
        yield batch.append_column("pieces", tokenizer.count_pieces(batch["pre_token"]))


def _join_frequent(
    definition: Broadcast, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for frequent pre-tokens, plus a row per rare one."""
    tokenizer = BatchTokenizer(definition.value)
    frequent_pre_tokens = frequent.value["pre_token"]
    piece_counts = np.append(frequent.value["pieces"].to_numpy(), 0)
    for batch in blocks(batches, "text", JOIN_BATCH_BYTES):
        terms, row_idx, term_idx, counts = term_frequencies(
            *tokenizer.pre_tokens(batch["text"])
        )
        n_pieces = piece_counts[lookup_indices(frequent_pre_tokens, terms)][term_idx]
        subtotals = np.bincount(row_idx, counts * n_pieces, len(batch)).astype(np.int64)
        yield _to_partial_counts_batch(
            batch, pa.nulls(len(batch), pa.string()), subtotals, batch["n_bytes"]
        )

        rare_idx = np.flatnonzero(n_pieces == 0)
        doc_keys = batch.select(_DOCUMENT_COLUMNS).take(row_idx[rare_idx])
        yield _to_partial_counts_batch(
            doc_keys,
            terms.take(term_idx[rare_idx]),
            counts[rare_idx],
            pa.nulls(len(rare_idx), pa.int64()),
        )


def _to_partial_counts_batch(
    docs: pa.RecordBatch, pre_tokens: pa.Array, counts: np.ndarray, n_bytes: pa.Array
) -> pa.RecordBatch:
    keys = {name: docs[name] for name in _DOCUMENT_COLUMNS}
    return pa.record_batch(
        {**keys, "pre_token": pre_tokens, "n": counts, "n_bytes": n_bytes}
    )
