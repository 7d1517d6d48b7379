"""Split tokenized documents into pieces that fit a training sequence, and assemble packed pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import (
    to_binary_array,
    blocks,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from scorewright.llm.frames import doc_id, valid_text
from scorewright.llm.tokens import BatchTokenizer
from scorewright.llm.vocabularies import TokenizerDefinition

ENCODING_BYTES = 2**21
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: TokenizerDefinition, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    No shuffle is needed. Only documents over the capacity are split, and only their first piece may
    be short. ``start`` is a piece's token offset in its document, and ``ids`` holds its token ids as
    little-endian uint32. A null or empty text yields just ``end_id``. Rows are processed independently,
    regardless of ``doc_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchTokenizer(broadcast_tokenizer.value)
        for block in blocks(batches, "text", ENCODING_BYTES):
            ids, offsets = encoder.encode(block["text"])
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            row_idx = parent_indices(sizes_to_offsets(n_full + 1))
            piece_idx = concat_ranges(np.zeros_like(n_full), n_full + 1)
            end = remainder[row_idx] + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        4 * sizes_to_offsets(length),
                    ),
                }
            )

    return docs.select(doc_id(), valid_text().alias("text")).mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
