"""Suffix-array-style substring deduplication: remove long byte strings seen earlier in the corpus.

1. Exact duplicates are collapsed, and the distinct texts are assigned addresses in id order.
2. A lossless prefilter drops regions that cannot contain a repeat, usually most of the text.
3. ``prefix_doubling`` ranks the remaining suffixes. A rank lower than the suffix's own address
   means its prefix occurred earlier, so those bytes are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.copies import distinct_texts, select_representative_rows
from scorewright.llm.frames import doc_id, join_lookup, raw_text, text_digest
from scorewright.llm.prefix_doubling import MAX_BUCKET_SUFFIXES, find_tied_suffixes
from scorewright.llm.windows import find_duplicate_candidates
from scorewright.workspace import Scratch, materialize_as_parquet

MIN_BYTES = 100
ADDRESS_BITS = 62
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket: int = MAX_BUCKET_SUFFIXES
) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte spans (``start``, ``end``) that repeat earlier text.

    A byte is in a span if it is covered by a ``min_bytes`` substring that also starts earlier, either
    in a document with a smaller id or in the same document (overlaps allowed). Substrings never cross
    documents. Null or short texts have no spans. Null ids sort last. Rows with the same id and text
    count as one document and get the same spans; different texts sharing an id are ordered by
    SHA-256. Empty input returns an empty DataFrame. ``max_bucket`` only limits per-task memory.
    """
    joined_df, temp_col, spans = _with_spans(docs, min_bytes, max_bucket)
    return joined_df.withColumn("repeats", spans).drop(temp_col)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, including any partially covered characters.

    All rows are kept, even if their text becomes empty. ``n_chars`` is updated if present.
    """
    joined_df, temp_col, spans = _with_spans(docs, min_bytes, MAX_BUCKET_SUFFIXES)
    has_repeats = F.size(temp_col) > 0
    remaining_text = bytes_outside_spans(
        _align_to_char_boundaries(F.col(temp_col))
    ).cast("string")
    text = F.when(has_repeats, remaining_text).otherwise(F.col("text"))
    deduped_df = joined_df.withColumn(temp_col, spans).withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_repeats, n_chars).otherwise(F.col("n_chars"))
        )
    return deduped_df.drop(temp_col)


def bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the bytes of a document's text that fall outside the given sorted spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(raw_text())))

    def concat_remaining(data: Column) -> Column:
        parts = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        return F.concat_ws("", parts.cast("array<string>")).cast("binary")

    return _apply_to_text_bytes(concat_remaining)


def _apply_to_text_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the text's bytes, evaluating them once to avoid a copy per span."""
    return F.transform(F.array(raw_text()), func)[0]


def _align_to_char_boundaries(spans: Column) -> Column:
    """Widen the spans to the nearest UTF-8 character boundaries."""

    def find_boundary(data: Column, position: Column, step: int) -> Column:
        def is_continuation(shift: int) -> Column:
            return F.substring(data, position + shift * step + 1, 1).between(
                b"\x80", b"\xbf"
            )

        distance = (
            F.when(~is_continuation(0), 0)
            .when(~is_continuation(1), 1)
            .when(~is_continuation(2), 2)
            .otherwise(3)
        )
        return position + step * distance

    def widen_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                find_boundary(data, span["start"], -1).alias("start"),
                find_boundary(data, span["end"], 1).alias("end"),
            ),
        )

    return _apply_to_text_bytes(widen_spans)


def _with_spans(
    docs: DataFrame, min_bytes: int, max_bucket: int
) -> tuple[DataFrame, str, Column]:
    """Return the documents with a temporary lookup column, its name, and a spans expression over it."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    repeats = _repeats_by_text(docs, min_bytes, max_bucket)
    # Short texts have no lookup row and often many duplicates, so key them by id to avoid skew.
    join_key = F.when(_has_min_bytes(min_bytes), text_digest()).otherwise(
        F.unhex(F.hex(doc_id()))
    )
    joined_df, lookup_col = join_lookup(docs, {"digest": join_key}, repeats, "n_rows")
    metadata = F.col(lookup_col)
    full_span = F.struct(
        F.lit(0).alias("start"), F.octet_length(raw_text()).alias("end")
    )
    is_duplicate = metadata.isNotNull() & ~doc_id().eqNullSafe(metadata["doc_id"])
    spans = F.coalesce(metadata["spans"], F.array())
    return (
        joined_df,
        lookup_col,
        F.when(is_duplicate, F.array(full_span)).otherwise(spans),
    )


def _has_min_bytes(min_bytes: int) -> Column:
    return F.octet_length(raw_text()) >= min_bytes


def _repeats_by_text(docs: DataFrame, min_bytes: int, max_bucket: int) -> DataFrame:
    """Materialize the first id and spans of each long text that has duplicates or repeated spans."""
    long_docs = docs.filter(_has_min_bytes(min_bytes))
    with Scratch(docs.sparkSession, "repeats") as scratch:
        texts, offset_bits = _assign_addresses(long_docs, scratch)
        representatives, lookup_col = select_representative_rows(long_docs, texts)
        full_texts = representatives.select(
            F.col(lookup_col)["address"].alias("address"), raw_text().alias("bytes")
        )
        candidates = _merge_runs_into_spans(
            find_duplicate_candidates(full_texts, min_bytes), min_bytes, offset_bits
        )
        regions = scratch.table(
            _extract_regions(
                long_docs, scratch.table(texts.join(candidates, "address"))
            )
        )

        ranks = find_tied_suffixes(regions, min_bytes, offset_bits, scratch, max_bucket)
        spans = _merge_runs_into_spans(
            ranks.filter("rank < address"), min_bytes, offset_bits
        )
        repeats = texts.join(spans, "address", "left").filter(
            "n_rows > 1 OR spans IS NOT NULL"
        )
        return materialize_as_parquet(
            repeats.select("digest", "doc_id", "n_rows", "spans"), "repeats"
        )


def _assign_addresses(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return the distinct texts with their start ``address``, and the bit width of a byte offset."""
    digests = docs.select(
        doc_id(),
        text_digest().alias("digest"),
        F.octet_length(raw_text()).alias("n_bytes"),
    )
    sorted_texts = distinct_texts(digests, "n_bytes").orderBy(
        F.asc_nulls_last("doc_id"), "digest"
    )
    texts = scratch.table(
        sorted_texts.withColumn("id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("id", _ROW_BITS)
    row_idx = F.col("id") % 2**_ROW_BITS
    max_values = texts.agg(
        F.max(partition_id), F.max(row_idx), F.max("n_bytes")
    ).first()
    partition_bits, row_bits, offset_bits = (
        (value or 0).bit_length() for value in max_values
    )
    if partition_bits + row_bits + offset_bits > ADDRESS_BITS:
        raise ValueError(
            "Too many texts for the length of the longest; split the longest ones"
        )
    address = F.shiftleft(F.shiftleft(partition_id, row_bits) + row_idx, offset_bits)
    return texts.withColumn("address", address).drop("id", "n_bytes"), offset_bits


def _merge_runs_into_spans(runs: DataFrame, length: int, offset_bits: int) -> DataFrame:
    """Merge runs of byte windows into maximal ``spans``, returning one row per text ``address``."""
    text_window = (
        "PARTITION BY text ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        runs.selectExpr(
            f"shiftright(address, {offset_bits}) AS text",
            f"int(address % {2**offset_bits}) AS start",
            f"int(start + n + {length - 1}) AS end",
        )
        .selectExpr(
            "*", f"start > max(end) OVER ({text_window} 1 PRECEDING) AS is_apart"
        )
        .selectExpr(
            "*", f"count_if(is_apart) OVER ({text_window} CURRENT ROW) AS span_no"
        )
        .groupBy("text", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .select(F.shiftleft("text", offset_bits).alias("address"), "spans")
    )


def _extract_regions(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``address`` and ``bytes`` of each span in the candidate texts."""
    representatives, lookup_col = select_representative_rows(docs, candidates)
    metadata = F.col(lookup_col)

    def extract_spans(data: Column) -> Column:
        return F.transform(
            metadata["spans"],
            lambda span: F.struct(
                (metadata["address"] + span["start"]).alias("address"),
                F.substring(data, span["start"] + 1, span["end"] - span["start"]).alias(
                    "bytes"
                ),
            ),
        )

    return representatives.select(F.inline(_apply_to_text_bytes(extract_spans)))
