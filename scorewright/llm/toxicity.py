"""Score documents for toxicity using a weighted lexicon.

Text is normalised to undo obfuscation such as leetspeak (``1d10t``) or Cyrillic homoglyphs, and a
single Aho-Corasick pass finds all terms and exception phrases. The score increases with the term
*density*: the total weight of the terms outside exception phrases, divided by the text length.

Scoring is map-only and needs no shuffle. ``lexicon_fit`` learns terms from labelled data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import run_offsets
from scorewright.llm.frames import map_texts
from scorewright.llm.letters import SPACE, CharTable, CodePointBatch, plain_form
from scorewright.llm.toxic_terms import (
    EXCEPTIONS,
    HOMOGLYPHS,
    SEED_TERMS,
    SYMBOL_SUBSTITUTIONS,
)

REJECT_SCORE = 0.7
# Smoothing added to every word count, so one mild term does not get a very short text rejected.
PRIOR_WORDS = 60

_HOMOGLYPH_TO_LETTER = {
    char: ord(letter) for letter, chars in HOMOGLYPHS.items() for char in chars
}


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the density threshold for rejecting a text.

    Entries are words or phrases and match whole words; a trailing ``*`` matches any suffix.
    """

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    reject_density: float = 0.01


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.7, otherwise 0).

    The score depends only on the text, which is not truncated. Null or empty text scores 0. Rows
    are scored independently, so duplicate rows and null ids are preserved, and empty input returns
    an empty DataFrame.
    """
    score = _toxicity_score(lexicon)
    return docs.withColumns(
        {"score": score, "predicted": (score >= REJECT_SCORE).cast("int")}
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0."""
    return docs.filter(_toxicity_score(lexicon) < REJECT_SCORE)


def term_density(lexicon: Lexicon) -> Column:
    """Return a column with each document's total matched term weight per word."""
    return map_texts(lambda: _make_density_fn(lexicon), "double")


def deobfuscate(texts: pa.Array) -> CodePointBatch:
    """Normalise texts to lowercase, single-spaced words, replacing homoglyphs and leetspeak."""
    code_points, offsets = CodePointBatch.of(texts, margin=" ")
    chars = _NORMALISATION_TABLE(code_points)
    symbol_idx = np.flatnonzero(
        np.logical_or.reduce([chars == ord(symbol) for symbol in SYMBOL_SUBSTITUTIONS])
    )
    run_bounds = run_offsets(symbol_idx - np.arange(len(symbol_idx)))
    first = symbol_idx[run_bounds[:-1]]
    last = symbol_idx[run_bounds[1:] - 1]
    in_word = (chars[last + 1] != SPACE) & (
        (chars[first - 1] != SPACE) | (chars[first] == ord("$")) & (first == last)
    )
    replacements = np.select(
        [chars[symbol_idx] == ord(symbol) for symbol in SYMBOL_SUBSTITUTIONS],
        [*map(ord, SYMBOL_SUBSTITUTIONS.values())],
    )
    chars[symbol_idx] = np.where(
        np.repeat(in_word, np.diff(run_bounds)), replacements, SPACE
    )
    return CodePointBatch(chars, offsets).squeezed()


def _normalise_char(char: str) -> int:
    if char in SYMBOL_SUBSTITUTIONS:
        return ord(char)
    normalised = plain_form(char)
    return _HOMOGLYPH_TO_LETTER.get(char) or _HOMOGLYPH_TO_LETTER.get(
        chr(normalised), normalised
    )


_NORMALISATION_TABLE = CharTable(_normalise_char)


def _toxicity_score(lexicon: Lexicon) -> Column:
    """Return a logistic function of log density, equal to ``REJECT_SCORE`` at the threshold."""
    odds = (
        F.pow(term_density(lexicon) / lexicon.reject_density, 2)
        * REJECT_SCORE
        / (1 - REJECT_SCORE)
    )
    return 1 - 1 / (1 + odds)


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton over the terms and exception phrases.

    Each value holds the offsets of the first and last letters from the match end, and the weight.
    """
    entries = {**lexicon.terms, **dict.fromkeys(lexicon.exceptions, 0.0)}
    patterns = deobfuscate(pa.array(entries.keys(), pa.string())).strings().to_pylist()
    automaton = ahocorasick.Automaton()
    for (entry, weight), pattern in zip(entries.items(), patterns):
        if pattern.strip():
            is_whole_word = not entry.endswith("*")
            key = pattern if is_whole_word else pattern.rstrip()
            # The digit 1 is normalised to i, but can also be a substitute for l.
            for variant in {key, key.replace("l", "i")}:
                automaton.add_word(variant, (len(key) - 2, int(is_whole_word), weight))
    automaton.make_automaton()
    return automaton


def _make_density_fn(lexicon: Lexicon) -> Callable[[pa.Array], pa.Array]:
    automaton = _build_automaton(lexicon)

    def compute_densities(texts: pa.Array) -> pa.Array:
        normalised = deobfuscate(texts)
        raw_matches = automaton.iter(normalised.joined()) if len(automaton) else ()
        matches = np.fromiter(
            (
                (end - first, end - last, weight)
                for end, (first, last, weight) in raw_matches
            ),
            [("first", np.int64), ("last", np.int64), ("weight", np.float64)],
        )
        matches = matches[
            np.lexsort((matches["weight"], -matches["last"], matches["first"]))
        ]
        # Drop matches nested in a longer match; this is how exception phrases suppress terms.
        outermost = matches[
            np.diff(np.maximum.accumulate(matches["last"]), prepend=-1) > 0
        ]
        row_idx = np.searchsorted(normalised.offsets, outermost["first"], "right") - 1
        weights = np.bincount(row_idx, outermost["weight"], len(texts))
        n_words = (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(normalised.points == SPACE), normalised.offsets
                )
            )
            - 1
        )
        return pa.array(weights / (n_words + PRIOR_WORDS))

    return compute_densities
