"""Text normalisation and word hashing on batches of Unicode code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewright.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
DROPPED = 0
N_CODE_POINTS = 0x110000

# Combining diacritical marks and variation selectors.
_IGNORED_MARKS = (range(0x0300, 0x0370), range(0xFE00, 0xFE10))


class CodePointBatch(NamedTuple):
    """The concatenated code points of a batch of texts, with per-text offsets."""

    points: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, margin: str = "") -> CodePointBatch:
        """Decode non-null strings, padding each with ``margin`` on both sides."""
        joined = margin + (2 * margin).join(texts.to_pylist()) + margin
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2 * len(margin))
        return CodePointBatch(
            np.frombuffer(joined.encode("utf-32-le"), np.int32, offsets[-1]), offsets
        )

    def joined(self) -> str:
        """Return all texts as a single string that ``offsets`` indexes into."""
        return self.points.tobytes().decode("utf-32-le")

    def strings(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        multibyte = np.flatnonzero(self.points > 0x7F)
        extra_bytes = sizes_to_offsets(
            1 + (self.points[multibyte] > 0x7FF) + (self.points[multibyte] > 0xFFFF)
        )
        offsets = self.offsets + extra_bytes[np.searchsorted(multibyte, self.offsets)]
        return to_binary_array(self.joined().encode(), offsets).view(pa.string())

    def squeezed(self) -> CodePointBatch:
        """Remove ``DROPPED`` characters and collapse consecutive spaces within each text."""
        texts = self._without(self.points == DROPPED)
        is_space = texts.points == SPACE
        is_repeated = is_space & np.roll(is_space, 1)
        is_repeated[texts.offsets[:-1]] = False
        return texts._without(is_repeated)

    def _without(self, drop_mask: np.ndarray) -> CodePointBatch:
        dropped = np.flatnonzero(drop_mask)
        if not len(dropped):
            return self
        return CodePointBatch(
            self.points[~drop_mask],
            self.offsets - np.searchsorted(dropped, self.offsets),
        )


class CharTable:
    """A memoised character-to-integer mapping, evaluated once per distinct character per task."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._known: np.ndarray | None = None

    def __reduce__(self) -> tuple:
        return CharTable, (self._rule,)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.full(N_CODE_POINTS, -1, np.int32)
        values = self._known.take(points)
        if values.min(initial=0) < 0:
            uncached = np.unique(points[values < 0])
            self._known[uncached] = [self._rule(chr(point)) for point in uncached]
            values = self._known.take(points)
        return values


def plain_form(char: str) -> int:
    """Normalise and lowercase a letter or digit. Drop invisible marks and map separators to a space."""
    category = unicodedata.category(char)
    if category == "Cf" or any(ord(char) in block for block in _IGNORED_MARKS):
        return DROPPED
    normalised = unicodedata.normalize("NFKC", char)
    if len(normalised) == 1:
        char, category = normalised, unicodedata.category(normalised)
    return ord(char.lower()[0]) if category[0] in "LMN" else SPACE


_NORMALISATION_TABLE = CharTable(plain_form)


def normalise_texts(
    texts: pa.Array, table: CharTable = _NORMALISATION_TABLE
) -> CodePointBatch:
    """Normalise texts to words separated by single spaces, with a leading and a trailing space.

    A text without words becomes a single space.
    """
    points, offsets = CodePointBatch.of(texts, margin=" ")
    return CodePointBatch(table(points), offsets).squeezed()


def shingle_hashes(
    texts: CodePointBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the word shingles of normalised texts, with per-text offsets.

    A text with fewer than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    word_hashes, n_words = _word_hashes(texts)
    offsets = sizes_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes *= GOLDEN_RATIO
        hashes += padded[shift : shift + len(hashes)]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    return mix64(hashes[concat_ranges(offsets[:-1], n_shingles)]), sizes_to_offsets(
        n_shingles
    )


def _word_hashes(texts: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the word count of each text."""
    spaces = np.flatnonzero(texts.points == SPACE)
    sizes = np.diff(spaces, append=len(texts.points))
    factors = mix64(np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64))
    terms = factors.take(concat_ranges(np.zeros_like(spaces), sizes))
    terms *= texts.points.view(np.uint32)
    hashes = np.add.reduceat(terms, spaces)[sizes > 1]
    return mix64(hashes), np.diff(np.searchsorted(spaces, texts.offsets)) - 1
