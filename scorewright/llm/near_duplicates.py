"""Group documents that are exact or near duplicates.

1. Deduplicate identical texts and compute an Order MinHash signature per text and hash table.
2. Bucket texts by signature, and deduplicate buckets that have the same members.
3. Verify each bucket in one task by banded alignment, emitting only the links of a spanning forest.
4. Take the connected components of the links as the duplicate classes.

A bucket too large for one task is verified in blocks that share one leader, which usually connects
them all. If it does not, members that share too few shingles with all other components combined
are pruned, as they cannot gain a link. The remaining members outside the largest component are
compared with every other member, block by block. No link is lost, and both a huge class of near
duplicates and many different texts with the same boilerplate take at most linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import (
    to_binary_array,
    blocks,
    flatten_bytes,
    sizes_to_offsets,
    run_offsets,
    rebatch_by_key,
)
from scorewright.llm.components import connected_components
from scorewright.llm.copies import (
    distinct_texts,
    select_representative_rows,
    deduplicate_by_text,
)
from scorewright.llm.frames import doc_id, join_lookup, text_digest, valid_text
from scorewright.llm.letters import normalise_texts, shingle_hashes
from scorewright.llm.order_minhash import signatures, spanning_links
from scorewright.workspace import Scratch, materialize_as_parquet

# Block capacity in short texts. A long text counts as several, according to its ``weight``.
MAX_BLOCK_MEMBERS = 1024
# Oversized buckets are first split into blocks of this size, to spread them evenly over tasks.
FIRST_BLOCK_MEMBERS = 128

_SHINGLE_HASH_COLUMNS = ("shingles", "upper_halves")


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and search settings for near-duplicate detection.

    Texts are compared as sequences of word shingles, ignoring case and punctuation, using the
    similarity defined in ``order_minhash``. With the defaults, a pair exactly at the threshold is
    missed by every hash table about once in a million. ``block_shingles`` only bounds task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_tables: int = 20
    n_minima: int = 3
    block_shingles: int = 2**19


def group_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add ``class_id`` (smallest id) and ``class_size`` (row count) of each row's duplicate class.

    A class is a connected component of near duplicates. A text shorter than a shingle counts as one
    shingle. Texts without words are grouped only with exact duplicates, and null is treated as
    empty. Duplicate rows are all kept and counted. Null ids sort last, so ``class_id`` is null only
    if the class has no other id. Empty input gives an empty result.
    """
    joined, lookup_col = join_lookup(
        docs, {"digest": text_digest()}, _classes(docs, nearness), "n_rows"
    )
    return joined.withColumns(
        {
            "class_id": F.coalesce(F.col(lookup_col)["class_id"], doc_id()),
            "class_size": F.coalesce(F.col(lookup_col)["class_size"], F.lit(1)),
        }
    ).drop(lookup_col)


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each ``group_near_duplicates`` class."""
    classes = _classes(docs, nearness)
    joined, lookup_col = join_lookup(docs, {"digest": text_digest()}, classes, "n_rows")
    class_info = F.col(lookup_col)
    deduplicated = joined.filter(
        class_info.isNull()
        | class_info["stays"] & doc_id().eqNullSafe(class_info["class_id"])
    )
    if not classes.filter("stays AND n_firsts > 1").isEmpty():
        deduplicated = deduplicate_by_text(
            deduplicated, F.coalesce(class_info["n_firsts"], F.lit(1)) > 1
        )
    return deduplicated.drop(lookup_col)


def _classes(docs: DataFrame, nearness: NearDuplicateSettings) -> DataFrame:
    """Materialise one row for each distinct text whose duplicate class has multiple rows."""
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        texts = scratch.table(
            distinct_texts(_compute_signatures(docs, nearness), "weight", "signatures")
        )
        members = scratch.table(_bucket_members(texts, scratch))
        shingles = scratch.table(_compute_shingles(docs, members, nearness, scratch))
        components = connected_components(
            _find_tile_links(
                _assign_blocks(members.join(shingles, "digest")), nearness
            ),
            scratch,
        )

        multi_block_members = members.filter("n_blocks > 1")
        if not multi_block_members.isEmpty():
            components = _link_across_blocks(
                multi_block_members, shingles, components, nearness, scratch
            )
        return materialize_as_parquet(
            _label_duplicate_classes(texts, components, scratch), "classes"
        )


def _compute_signatures(docs: DataFrame, nearness: NearDuplicateSettings) -> DataFrame:
    """Compute each row's signatures and ``weight``, the block capacity that its text uses."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            shingles, offsets = shingle_hashes(
                normalise_texts(block["text"]), nearness.shingle_words
            )
            sizes = np.diff(offsets)
            hashes = signatures(shingles, offsets, nearness.n_tables, nearness.n_minima)
            signature_offsets = sizes_to_offsets(nearness.n_tables * (sizes > 0))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "digest": block["digest"],
                    "weight": np.clip(
                        -(-sizes * MAX_BLOCK_MEMBERS // nearness.block_shingles),
                        1,
                        MAX_BLOCK_MEMBERS // 2,
                    ),
                    "signatures": pa.ListArray.from_arrays(
                        signature_offsets, hashes.ravel()
                    ),
                }
            )

    rows = docs.select(
        doc_id(), text_digest().alias("digest"), valid_text().alias("text")
    )
    schema = "doc_id long, digest binary, weight long, signatures array<long>"
    return rows.mapInArrow(sketch_batches, schema)


def _bucket_members(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the texts in each distinct multi-member bucket, keyed by a hash of its members."""
    member_cols = ("digest", "doc_id", "n_rows", "n_firsts", "weight")
    entries = texts.select(*member_cols, F.explode("signatures").alias("key"))
    total_weight = F.sum("weight")
    n_blocks = F.when(
        total_weight > MAX_BLOCK_MEMBERS, F.ceil(total_weight / FIRST_BLOCK_MEMBERS)
    ).otherwise(1)
    # Vary the leader by bucket, so that a single outlier cannot become the leader of them all.
    buckets = scratch.table(
        entries.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("digest")).alias("bucket"),
            n_blocks.alias("n_blocks"),
            F.min(F.hash("digest", "key")).alias("leader"),
        )
        .filter("n > 1")
    )
    joined, lookup_col = join_lookup(entries, {"key": F.col("key")}, buckets, "n")
    return (
        joined.select("*", f"{lookup_col}.*")
        .filter("n > 1")
        .groupBy("bucket", "n_blocks", *member_cols)
        .agg(F.bool_or(F.hash("digest", "key") == F.col("leader")).alias("leads"))
    )


def _compute_shingles(
    docs: DataFrame,
    members: DataFrame,
    nearness: NearDuplicateSettings,
    scratch: Scratch,
) -> DataFrame:
    """Compute the shingle hashes of each bucketed text, split into lower and upper 32-bit halves.

    The lower halves, ``shingles``, are enough to compare two texts.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, offsets = shingle_hashes(
                normalise_texts(block["text"]), nearness.shingle_words
            )
            halves = [
                to_binary_array(h.astype(np.uint32), 4 * offsets)
                for h in (hashes, hashes >> 32)
            ]
            yield pa.record_batch(
                [block["digest"], *halves], ["digest", *_SHINGLE_HASH_COLUMNS]
            )

    distinct_members = scratch.table(
        members.select("digest", "doc_id", "n_rows", "n_firsts").distinct()
    )
    texts, _ = select_representative_rows(docs, distinct_members)
    rows = texts.select(text_digest().alias("digest"), valid_text().alias("text"))
    return rows.mapInArrow(
        shingle_batches, "digest binary, shingles binary, upper_halves binary"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks, one ``tile`` each, replicating its leader to all."""
    hashed_block = "array(pmod(xxhash64(digest, bucket), n_blocks))"
    block = F.expr(f"explode(if(leads, sequence(0L, n_blocks - 1), {hashed_block}))")
    return members.withColumn("block", block).withColumn(
        "tile", F.xxhash64("bucket", "block")
    )


def _link_across_blocks(
    members: DataFrame,
    shingles: DataFrame,
    components: DataFrame,
    nearness: NearDuplicateSettings,
    scratch: Scratch,
) -> DataFrame:
    """Update ``components`` with links between members that were assigned to different blocks."""
    unresolved = scratch.table(_reassign_blocks(members, components, scratch))
    if unresolved.isEmpty():
        return components
    texts = unresolved.select("digest", "root").distinct().join(shingles, "digest")
    candidates = scratch.table(
        _find_link_candidates(texts, nearness.threshold, scratch)
    )
    if candidates.isEmpty():
        return components
    reassigned = _reassign_blocks(
        unresolved.join(candidates, "digest"), components, scratch
    )
    tiles = _block_pairs(reassigned.join(shingles, "digest"))
    return connected_components(
        components.union(_find_tile_links(tiles, nearness)), scratch
    )


def _find_link_candidates(
    texts: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return the ``digest`` of each text that could be similar to one with a different ``root``.

    Similarity requires at least a ``threshold`` fraction of the text's shingles to match, so at
    least that many must also occur in other components.
    """

    def combine_hash_halves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "shingles"):
            (lower, offsets), (upper, _) = (
                flatten_bytes(block[column]) for column in _SHINGLE_HASH_COLUMNS
            )
            hashes = upper.view(np.int32).astype(np.int64) << 32 | lower.view(np.uint32)
            hashes_by_text = pa.ListArray.from_arrays(offsets // 4, hashes)
            yield block.select(["digest", "group"]).append_column(
                "hashes", hashes_by_text
            )

    occurrences = (
        texts.select(
            "digest", F.xxhash64("root").alias("group"), *_SHINGLE_HASH_COLUMNS
        )
        .mapInArrow(
            combine_hash_halves, "digest binary, group long, hashes array<long>"
        )
        .select("digest", "group", F.explode("hashes").alias("shingle"))
    )
    repeated_shingles = scratch.table(
        occurrences.groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            (F.min("group") < F.max("group")).alias("is_shared"),
        )
        .filter("n > 1")
    )
    joined, lookup_col = join_lookup(
        occurrences, {"shingle": F.col("shingle")}, repeated_shingles, "n"
    )
    shared_fraction = F.count_if(F.col(lookup_col)["is_shared"]) / F.count("*")
    shared_fractions = joined.groupBy("digest").agg(shared_fraction.alias("share"))
    return shared_fractions.filter(F.col("share") >= threshold - 1e-6).select("digest")


def _reassign_blocks(
    members: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Split buckets into ``n_outer`` blocks for smaller components, then ``n_inner`` for the largest."""
    with_roots = _with_roots(members.select("bucket", "digest", "weight"), components)
    bucket_stats = scratch.table(
        with_roots.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("n"),
            F.max_by("root", "weight").alias("majority"),
            F.ceil(F.max("weight") / MAX_BLOCK_MEMBERS).alias("n_inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / MAX_BLOCK_MEMBERS).alias(
                "n_outer"
            ),
        )
    )
    joined, lookup_col = join_lookup(
        with_roots, {"bucket": F.col("bucket")}, bucket_stats, "n"
    )
    member_hash = "xxhash64(digest, bucket)"
    block_expr = f"if(root = majority, n_outer + pmod({member_hash}, n_inner), pmod({member_hash}, n_outer))"
    return (
        joined.select("*", f"{lookup_col}.*")
        .filter("n_outer > 0")
        .selectExpr(*with_roots.columns, "n_outer", "n_inner", f"{block_expr} AS block")
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Pair each outer block with every block in its bucket, assigning one ``tile`` per pair."""
    other_block = F.expr(
        "explode(sequence(0L, n_outer - 1 + if(block < n_outer, n_inner, 0)))"
    )
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return members.withColumn("other", other_block).withColumn("tile", tile)


def _find_tile_links(tiles: DataFrame, nearness: NearDuplicateSettings) -> DataFrame:
    """Return digest pairs that form a spanning forest of the near duplicates in each tile."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            data, offsets = flatten_bytes(batch["shingles"])
            shingles = data.view(np.uint32)
            offsets = offsets // 4
            pairs = []
            tile_bounds = run_offsets(batch["tile"].to_numpy()).tolist()
            for start, end in zip(tile_bounds, tile_bounds[1:]):
                tile_offsets = offsets[start : end + 1]
                links = spanning_links(
                    shingles[tile_offsets[0] : tile_offsets[-1]],
                    tile_offsets - tile_offsets[0],
                    nearness.threshold,
                )
                pairs += [(start + src, start + dst) for src, dst in links]
            endpoints = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [batch["digest"].take(end) for end in endpoints], ["one", "other"]
            )

    partitioned = tiles.select("tile", "digest", "shingles").repartition("tile")
    sorted_tiles = partitioned.sortWithinPartitions("tile", "digest")
    return sorted_tiles.mapInArrow(verify_tiles, "one binary, other binary")


def _with_roots(texts: DataFrame, components: DataFrame) -> DataFrame:
    joined = texts.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "digest"))


def _label_duplicate_classes(
    texts: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    with_roots = _with_roots(
        texts.select("digest", "doc_id", "n_rows", "n_firsts"), components
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    classes = scratch.table(
        with_roots.groupBy("root")
        .agg(representative.alias("first"), F.sum("n_rows").alias("class_size"))
        .filter("class_size > 1")
    )
    joined, lookup_col = join_lookup(
        with_roots, {"root": F.col("root")}, classes, "class_size"
    )
    return joined.filter(F.col(lookup_col).isNotNull()).selectExpr(
        "digest",
        "n_rows",
        "n_firsts",
        f"{lookup_col}.class_size",
        f"{lookup_col}.first.doc_id AS class_id",
        f"{lookup_col}.first.digest = digest AS stays",
    )
