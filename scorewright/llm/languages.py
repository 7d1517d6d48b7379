"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample text. The better
the sample predicts the text, the fewer phrases are needed. A suffix automaton of the sample finds
each longest match in one step per byte.

Fitting is a single scan with a bounded aggregation. Prediction is a map over the documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.arrays import slice_by_bytes, flatten_bytes, sizes_to_offsets
from scorewright.llm.frames import map_texts, valid_text
from scorewright.llm.letters import DROPPED, SPACE, CharTable, normalise_texts

UNDETERMINED = "und"
SAMPLE_CHARS = 2**16
MAX_TOTAL_CHARS = 2**22
EXCERPT_CHARS = 256
# Parsing restarts after this many bytes, so it can be vectorised across all chunks of all texts.
STRIP_BYTES = 256
PARSING_BYTES = 2**23

_INVALID_UTF8_BYTE = 0xFF


class SuffixAutomaton(NamedTuple):
    """The suffix automaton of a language's sample, with edges as (state, byte, next state) rows."""

    language: str
    sample_bytes: int
    edges: np.ndarray


def fit_languages(
    docs: DataFrame,
    sample_chars: int = SAMPLE_CHARS,
    max_total_chars: int = MAX_TOTAL_CHARS,
) -> list[SuffixAutomaton]:
    """Build a suffix automaton for each ``lang`` value from hash-sampled text excerpts.

    Samples are limited to ``sample_chars`` characters per language and ``max_total_chars`` in
    total. Rows with a null language or no letters are ignored, and duplicate texts are counted
    once.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), valid_text().alias("text")
    ).filter(F.col("lang").isNotNull())
    n_languages = max(labelled.select("lang").distinct().count(), 1)
    n_excerpts = min(sample_chars, max_total_chars // n_languages) // EXCERPT_CHARS
    if not n_excerpts:
        raise ValueError(f"The samples are too small for {n_languages} languages")
    first_letter = F.regexp_instr("text", F.lit(r"\p{L}"))
    offset_range = F.greatest(
        F.length("text") - F.col("first_letter") - EXCERPT_CHARS, F.lit(1)
    )
    start = (F.col("first_letter") + F.pmod("ticket", offset_range)).cast("int")
    automata = (
        labelled.withColumns(
            {"ticket": F.xxhash64("text"), "first_letter": first_letter}
        )
        .filter("first_letter > 0")
        .select(
            "lang", "ticket", F.substring("text", start, EXCERPT_CHARS).alias("excerpt")
        )
        .groupBy("lang", F.pmod("ticket", n_excerpts))
        .agg(F.min_by("excerpt", "ticket").alias("excerpt"))
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("excerpt")), " ").alias("sample"))
        .mapInArrow(_build_automata, "lang string, sample_bytes long, edges binary")
    )
    return [
        SuffixAutomaton(language, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for language, size, edges in sorted(automata.collect())
    ]


def identify_languages(
    docs: DataFrame, automata: Sequence[SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, the best-matching language for the whole text, and a ``score`` in [0, 1].

    Phrase counts are multiplied by the log of the sample size, as larger samples produce longer
    matches by chance. Ties go to the language that sorts first. Null texts and texts without letters
    get ``und`` and 0, as do all texts if there are no automata. Rows are scored independently, so
    duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in automata]
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            texts, [SuffixAutomaton(*fields) for fields in broadcast_automata.value]
        )

    prediction = map_texts(
        lambda: predict_batch, "lang_pred string, score double", PARSING_BYTES
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _normalise_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] == "L":
        return ord(char.lower()[0])
    return DROPPED if category[0] == "M" or category == "Cf" else SPACE


_NORMALISATION_TABLE = CharTable(_normalise_char)


def _normalise_texts(texts: pa.Array) -> pa.Array:
    chunks = (
        normalise_texts(texts[chunk], _NORMALISATION_TABLE)
        for chunk in slice_by_bytes(texts)
    )
    return pa.concat_arrays([chunk.strings() for chunk in chunks])


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, text in zip(batch["lang"], _normalise_texts(batch["sample"])):
            sample = text.as_py().encode()
            edges = suffix_automaton(sample).tobytes()
            yield pa.record_batch(
                {
                    "lang": [language.as_py()],
                    "sample_bytes": [len(sample)],
                    "edges": [edges],
                }
            )


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of the sample's suffix automaton. Paths from state 0 spell its substrings."""
    transitions: list[dict[int, int]] = [{}]
    link, max_length, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        link.append(suffix_link)
        max_length.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, max_length[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        target = link[last] = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = add_state(
                dict(transitions[target]), link[target], max_length[state] + 1
            )
            link[target] = link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(chunks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy parse of each byte column. An unknown byte is its own phrase.

    The transition table has an extra state per byte, marking the start of a new phrase with that
    byte. Every missing edge leads to one of these states, so their visit count is the phrase count.
    """
    state, byte, target = edges.T
    alphabet = np.unique(byte)
    width = len(alphabet) + 1
    symbols = np.zeros(256, np.intp)
    symbols[alphabet] = np.arange(1, width)

    n_states = width + target.max(initial=0) + 1
    transitions = np.tile(np.arange(width, dtype=np.int32) * width, (n_states, 1))
    transitions[width + state, symbols[byte]] = (width + target) * width
    transitions[symbols[byte[state == 0]]] = transitions[width + target[state == 0]]

    state_offsets, phrase_counts = np.zeros((2, chunks.shape[1]), np.int32)
    for current_bytes in chunks:
        indices = symbols.take(current_bytes)
        indices += state_offsets
        state_offsets = transitions.take(indices)
        phrase_counts += state_offsets < width * width
    return phrase_counts


def _predict_languages(
    texts: pa.Array, automata: Sequence[SuffixAutomaton]
) -> pa.Array:
    data, offsets = flatten_bytes(_normalise_texts(texts))
    sizes = np.diff(offsets)
    padding = -sizes % STRIP_BYTES
    padded = np.insert(data, np.repeat(offsets[1:], padding), _INVALID_UTF8_BYTE)
    chunks = np.ascontiguousarray(padded.reshape(-1, STRIP_BYTES).T)
    chunk_offsets = sizes_to_offsets((sizes + padding) // STRIP_BYTES)[:-1]

    predicted = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    has_letters = sizes > 1
    if automata:
        bits = np.array([math.log2(model.sample_bytes + 1) for model in automata])
        phrase_counts = np.stack(
            [
                np.add.reduceat(count_phrases(chunks, model.edges), chunk_offsets)
                for model in automata
            ]
        )
        costs = (phrase_counts - padding).T[has_letters] * bits / bits.mean()
        predicted[has_letters] = costs.argmin(axis=1)
        score[has_letters] = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
            axis=1
        )
    languages = pa.array([*(model.language for model in automata), UNDETERMINED])
    return pa.StructArray.from_arrays(
        [languages.take(predicted), score], ["lang_pred", "score"]
    )
