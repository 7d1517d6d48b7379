"""Benchmark contamination detection using approximate string matching.

Benchmark items are split into overlapping passages. By the q-gram lemma, a passage of m characters
that matches with at most k edits preserves at least m - q + 1 - k q of its q-grams, on at most
k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, and
only bands that reach this count are verified by banded alignment. The filter has no false negatives.

The benchmark is indexed in blocks of bounded size. Each block is applied as a map over the
documents, so no shuffle is needed. Between blocks, the documents are materialised with their leaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    uint64_windows,
)
from scorewright.llm.frames import map_texts, temp_column_name, valid_text
from scorewright.llm.letters import CodePointBatch, normalise_texts
from scorewright.workspace import Scratch

QGRAM_SIZE = 8
MAX_HITS_AT_ONCE = 2**18
MAX_ALIGNMENTS_AT_ONCE = 2**13

_LEAKS_SCHEMA = "array<struct<item_id long, coverage double, edits int>>"


@dataclass(frozen=True)
class MatchSettings:
    """Leak matching criteria. Lengths are in characters, after normalising case and punctuation.

    A passage starts every ``stride`` characters, and the last is aligned to the end of the item. An
    item shorter than a passage forms a single passage. Items shorter than ``min_item_chars`` never
    match, as they can occur by chance. A passage may have ``error_rate`` edits per character, capped
    so that at least one q-gram stays intact. ``index_chars`` only limits memory use per task.
    """

    passage_chars: int = 80
    stride: int = 16
    error_rate: float = 0.1
    min_item_chars: int = 24
    index_chars: int = 2**21

    def __post_init__(self) -> None:
        if not (
            QGRAM_SIZE <= self.min_item_chars <= self.passage_chars and self.stride > 0
        ):
            raise ValueError(
                f"Need {QGRAM_SIZE} <= min_item_chars <= passage_chars, and a positive stride"
            )
        if not 0 <= self.error_rate < 1 / QGRAM_SIZE:
            raise ValueError(
                f"{QGRAM_SIZE}-grams can only filter for error rates below {1 / QGRAM_SIZE}"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(int),
            length // QGRAM_SIZE - 1,
        )

    def grams_needed(self, length: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for passages of this length."""
        return length - QGRAM_SIZE + 1 - QGRAM_SIZE * self.edit_budget(length)

    @property
    def half_band(self) -> int:
        """Half the band width in diagonals, which is also the stride between bands."""
        return max(int(self.edit_budget(self.passage_chars)), 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given a benchmark with ``item_id`` and ``text``.

    ``leaks`` lists every item with a matching passage, sorted by ``item_id``, with the fraction of
    its passages matched (``coverage``) and their minimum edit distance (``edits``). Null and empty
    texts on either side never match, and duplicate items are listed once. Duplicate rows and null
    ids are preserved. An empty benchmark flags no documents; empty input returns no rows.
    """
    searched_df, leaks = _search_benchmark(
        docs, benchmark, matching, prev_leaks_col := temp_column_name()
    )
    new_columns = {
        "contaminated": F.size(leaks) > 0,
        "leaks": F.sort_array(F.array_distinct(leaks)),
    }
    return searched_df.withColumns(new_columns).drop(prev_leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that ``find_leaks`` would not flag as contaminated."""
    searched_df, leaks = _search_benchmark(
        docs, benchmark, matching, prev_leaks_col := temp_column_name()
    )
    return searched_df.filter(F.size(leaks) == 0).drop(prev_leaks_col)


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings, prev_leaks_col: str
) -> tuple[DataFrame, Column]:
    """Return the documents and an expression for their leaks.

    Leaks from all blocks but the last are materialised in ``prev_leaks_col``.
    """
    sc = docs.sparkSession.sparkContext
    indexes = (
        sc.broadcast(tuple(_build_index(items, matching)))
        for items in _item_blocks(benchmark, matching.index_chars)
    )
    index = next(indexes)
    leaks = _find_block_leaks(index, matching)
    scratch = Scratch(docs.sparkSession, "leaks")
    materialised = []
    for next_index in indexes:
        docs = scratch.table(docs.withColumn(prev_leaks_col, leaks))
        scratch.release(*materialised)
        index.destroy()
        index, materialised = next_index, [docs]
        leaks = F.concat(prev_leaks_col, _find_block_leaks(index, matching))
    return docs, leaks


def _item_blocks(
    benchmark: DataFrame, max_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield at least one block of items. A block's last item may take it past ``max_chars``."""
    block, n_chars = [], 0
    items = benchmark.select(F.col("item_id").cast("long"), valid_text())
    for item_id, text in items.toLocalIterator():
        if n_chars >= max_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    yield block


class _QGramIndex(NamedTuple):
    """A block of concatenated benchmark items, with passage boundaries and a q-gram hash table."""

    item_ids: pa.Array
    points: np.ndarray
    item_at: np.ndarray
    n_passages: np.ndarray
    grams_needed: np.ndarray
    passage_starts: np.ndarray
    passage_ends: np.ndarray
    slot_bits: int
    slot_used: np.ndarray
    slot_offsets: np.ndarray
    places: np.ndarray


def _qgram_hashes(points: np.ndarray, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add hits, so no match is missed."""
    hashes = uint64_windows((points ^ (points >> 8)).astype(np.uint8))
    hashes *= GOLDEN_RATIO
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def _build_index(
    items: list[tuple[int | None, str]], matching: MatchSettings
) -> _QGramIndex:
    points, offsets = normalise_texts(
        pa.array([text for _, text in items], pa.string())
    )
    item_starts = offsets[:-1] + 1
    length = np.diff(offsets) - 2
    width = np.minimum(length, matching.passage_chars)
    is_eligible = length >= matching.min_item_chars
    n_passages = np.where(is_eligible, -((width - length) // matching.stride) + 1, 0)
    item = parent_indices(sizes_to_offsets(n_passages))
    shift = concat_ranges(np.zeros_like(n_passages), n_passages) * matching.stride
    starts = item_starts[item] + np.minimum(shift, (length - width)[item])

    positions = concat_ranges(
        item_starts[is_eligible], length[is_eligible] - QGRAM_SIZE + 1
    )
    bits = min(len(positions).bit_length() + 5, 23)
    slots = _qgram_hashes(points, bits)[positions]
    sizes = np.bincount(slots, minlength=2**bits)
    return _QGramIndex(
        item_ids=pa.array([item_id for item_id, _ in items], pa.int64()),
        points=points,
        item_at=parent_indices(offsets).astype(np.int32),
        n_passages=n_passages,
        grams_needed=matching.grams_needed(width),
        passage_starts=starts,
        passage_ends=starts + width[item],
        slot_bits=bits,
        slot_used=sizes > 0,
        slot_offsets=sizes_to_offsets(sizes).astype(np.int32),
        places=positions[np.argsort(slots)].astype(np.int32),
    )


def _find_block_leaks(broadcast_index: Broadcast, matching: MatchSettings) -> Column:
    """Return a column listing the block's items that have a matching passage in each document."""

    def search_batch(batch: pa.Array) -> pa.Array:
        index = _QGramIndex(*broadcast_index.value)
        texts = normalise_texts(batch)
        matches = [np.zeros((3, 0), np.int64)]
        for hits in _find_qgram_hits(texts, index, matching):
            text_pos, item_pos = _filter_dense_bands(*hits, index, matching)
            candidates = _find_candidates(texts, text_pos, item_pos, index, matching)
            for start in range(0, candidates.shape[1], MAX_ALIGNMENTS_AT_ONCE):
                chunk = candidates[:, start : start + MAX_ALIGNMENTS_AT_ONCE]
                matches.append(_verify_candidates(texts, chunk, index, matching))
        return _aggregate_leaks(np.hstack(matches), len(batch), index)

    return map_texts(lambda: search_batch, _LEAKS_SCHEMA)


def _find_qgram_hits(
    texts: CodePointBatch, index: _QGramIndex, matching: MatchSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text and item positions of hits, in chunks that overlap by a full match length."""
    slots = _qgram_hashes(texts.points, index.slot_bits)
    pos = np.flatnonzero(index.slot_used.take(slots))
    starts = index.slot_offsets[slots[pos]]
    n_hits = index.slot_offsets[slots[pos] + 1] - starts
    for chunk in slice_by_size(n_hits, MAX_HITS_AT_ONCE):
        overlap_end = pos[chunk.stop - 1] + matching.passage_chars + matching.half_band
        chunk = slice(chunk.start, np.searchsorted(pos, overlap_end))
        yield np.repeat(pos[chunk], n_hits[chunk]), index.places[
            concat_ranges(starts[chunk], n_hits[chunk])
        ]


def _filter_dense_bands(
    text_pos: np.ndarray,
    item_pos: np.ndarray,
    index: _QGramIndex,
    matching: MatchSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep hits in bands where the item as a whole has enough hits. Bands may share a hash bucket."""
    item = index.item_at[item_pos].astype(np.int64)
    mask = 2 ** (len(text_pos).bit_length() + 1) - 1
    bucket = ((text_pos - item_pos) // matching.half_band + item * 0x9E3779B1) & mask
    counts = np.bincount(bucket, minlength=mask + 1).astype(np.int32)
    max_band_hits = counts + np.maximum(np.roll(counts, 1), np.roll(counts, -1))
    is_dense = max_band_hits[bucket] >= index.grams_needed[item]
    return text_pos[is_dense], item_pos[is_dense]


def _find_candidates(
    texts: CodePointBatch,
    text_pos: np.ndarray,
    item_pos: np.ndarray,
    index: _QGramIndex,
    matching: MatchSettings,
) -> np.ndarray:
    """Return a (text, passage, first diagonal) column for each band that meets the q-gram bound."""
    first_passage = np.searchsorted(index.passage_ends, item_pos + QGRAM_SIZE)
    n_passages = np.maximum(
        np.searchsorted(index.passage_starts, item_pos, "right") - first_passage, 0
    )
    passage = concat_ranges(first_passage, n_passages)
    row = np.repeat(np.searchsorted(texts.offsets, text_pos, "right") - 1, n_passages)
    diagonal = (
        np.repeat(text_pos - item_pos, n_passages) + index.passage_starts[passage]
    )
    band_start = diagonal - diagonal % matching.half_band

    bands = np.hstack(
        [[row, passage, band_start], [row, passage, band_start - matching.half_band]]
    )
    bands = bands[:, np.lexsort(bands)]
    runs = run_offsets(*bands)
    bands = bands[:, runs[:-1]]
    min_hits = index.grams_needed[index.item_at[index.passage_starts[bands[1]]]]
    return bands[:, np.diff(runs) >= min_hits]


def _verify_candidates(
    texts: CodePointBatch,
    candidates: np.ndarray,
    index: _QGramIndex,
    matching: MatchSettings,
) -> np.ndarray:
    """Return a (text, passage, edits) column for each candidate that aligns within its edit budget."""
    row, passage, diagonal = candidates
    start = index.passage_starts[passage]
    length = index.passage_ends[passage] - start
    band_width = 2 * matching.half_band
    text_pos = diagonal + np.arange(length.max() + band_width)[:, None]
    in_bounds = (text_pos >= texts.offsets[row]) & (text_pos < texts.offsets[row + 1])
    region = np.where(in_bounds, texts.points.take(text_pos, mode="clip"), -1)

    gap_costs = np.arange(band_width, dtype=np.int32)[:, None]
    costs = np.zeros((band_width, len(row)), np.int32)
    edits = np.zeros_like(row)
    for step in range(length.max()):
        passage_char = index.points.take(start + step, mode="clip")
        next_costs = costs + (region[step : step + band_width] != passage_char)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
        is_last_char = length == step + 1
        edits[is_last_char] = costs[:, is_last_char].min(axis=0)
    return np.stack([row, passage, edits])[:, edits <= matching.edit_budget(length)]


def _aggregate_leaks(matches: np.ndarray, n_texts: int, index: _QGramIndex) -> pa.Array:
    """Aggregate each text's verified passage matches into one leak per benchmark item."""
    matches = matches[:, np.lexsort(matches[::-1])]
    row, passage, edits = matches[:, run_offsets(matches[0], matches[1])[:-1]]
    item = index.item_at[index.passage_starts[passage]]
    runs = run_offsets(row, item)
    row, item = row[runs[:-1]], item[runs[:-1]]
    leaks = pa.record_batch(
        {
            "item_id": index.item_ids.take(item),
            "coverage": np.diff(runs) / index.n_passages[item],
            "edits": np.minimum.reduceat(edits, runs[:-1]).astype(np.int32),
        }
    )
    offsets = np.searchsorted(row, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets, leaks.to_struct_array())
