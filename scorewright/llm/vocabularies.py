"""Pre-tokenization and pre-token encoding for each supported tokenizer type."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from scorewright.llm.arrays import flatten_bytes
from scorewright.llm.letters import SPACE, CharTable, CodePointBatch

# A JSON string for the tokenizers library, or a serialized sentencepiece model.
TokenizerDefinition = str | bytes

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The character sentencepiece uses to represent a space.
_WORD_BOUNDARY_MARKER = "\u2581"
# A Unicode noncharacter that distinguishes special tokens from text that normalises to match them.
_SPECIAL_TOKEN_MARKER = "\uffff"


class Vocabulary(Protocol):
    """Interface for a tokenizer's pre-tokenization and encoding steps."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the pre-token count per text."""

    def encode(self, pre_tokens: pa.Array) -> Iterator[Sequence[int]]:
        """Yield the token ids of each pre-token."""


def load_vocabulary(definition: TokenizerDefinition) -> Vocabulary:
    """Return the fastest implementation whose token ids match the tokenizer's own library."""
    if isinstance(definition, bytes):
        return SentencePieceVocabulary(SentencePieceProcessor(model_proto=definition))
    tokenizer = Tokenizer.from_str(definition)
    splitter = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    return (
        ByteLevelVocabulary
        if is_standard and tokenizer.normalizer is None
        else WordPieceVocabulary
    )(tokenizer)


class SentencePieceVocabulary:
    """Wraps a model whose pieces never span words. Special tokens are treated as ordinary text."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        self._word = re.compile(f"{_WORD_BOUNDARY_MARKER}+[^{_WORD_BOUNDARY_MARKER}]*")
        pieces = processor.id_to_piece(list(range(len(processor))))
        if processor.normalize("a") != f"{_WORD_BOUNDARY_MARKER}a" or any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError("The tokenizer does not encode each word alone")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_texts(
            texts, lambda text: self._word.findall(self._processor.normalize(text))
        )

    def encode(self, pre_tokens: pa.Array) -> Iterator[Sequence[int]]:
        # sentencepiece restores the leading boundary marker, unless the remaining text is empty.
        marker_ids = (self._processor.piece_to_id(_WORD_BOUNDARY_MARKER),)
        words = [word[1:] for word in pre_tokens.to_pylist()]
        return (
            ids or marker_ids for ids in self._processor.encode(words, num_threads=1)
        )


class WordPieceVocabulary:
    """Uses the tokenizer's own normalizer and pre-tokenizer. Each special token maps to one id."""

    def __init__(self, tokenizer: Tokenizer):
        if not _encodes_words_independently(tokenizer):
            raise ValueError("The tokenizer does not encode each word alone")
        self._tokenizer = tokenizer
        if isinstance(tokenizer.model, BPE):
            # The BPE cache would never hit, and its memory outlives the tokenizer in reused workers.
            tokenizer.model._resize_cache(0)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_texts(texts, self._words)

    def encode(self, pre_tokens: pa.Array) -> Iterator[Sequence[int]]:
        tokenize = self._tokenizer.model.tokenize
        special_ids = {
            _SPECIAL_TOKEN_MARKER + text: (token_id,)
            for text, token_id in self._special_ids.items()
        }
        for word in pre_tokens.to_pylist():
            yield special_ids.get(word) or [token.id for token in tokenize(word)]

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        words = []
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + segment)
            elif normalised := (
                segment if normalizer is None else normalizer.normalize_str(segment)
            ):
                words += [word for word, _ in splitter.pre_tokenize_str(normalised)]
        return words


class ByteLevelVocabulary(WordPieceVocabulary):
    """Standard byte-level pre-tokenization, vectorized over a batch using character classes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._classes = CharTable(partial(_get_char_class, tokenizer.pre_tokenizer))
        # Printable bytes map to themselves; space and the rest map to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        self._spelling = np.arange(256, dtype=np.int32)
        self._spelling[remapped_bytes] = 256 + np.arange(len(remapped_bytes))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        code_points, offsets = CodePointBatch.of(texts)
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(offsets.tolist(), texts.to_pylist())
            for match in self._special.finditer(text)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[list(chain.from_iterable(special_spans))] = True
        is_start = _pre_token_starts(
            code_points, self._classes(code_points).astype(np.int8), is_boundary
        )
        for span_start, span_end in special_spans:
            is_start[span_start + 1 : span_end] = False

        split_offsets = np.flatnonzero(is_start)
        return CodePointBatch(code_points, split_offsets).strings(), np.diff(
            np.searchsorted(split_offsets, offsets)
        )

    def encode(self, pre_tokens: pa.Array) -> Iterator[Sequence[int]]:
        tokenize = self._tokenizer.model.tokenize
        special_ids = self._special_ids
        data, offsets = flatten_bytes(pre_tokens)
        mapped_words = CodePointBatch(self._spelling.take(data), offsets).strings()
        for word, mapped_word in zip(pre_tokens.to_pylist(), mapped_words.to_pylist()):
            yield (
                [special_ids[word]]
                if word in special_ids
                else [token.id for token in tokenize(mapped_word)]
            )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check that pre-tokens exist and encode deterministically in any position or context."""
    if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    if any(
        step.get("prepend_scheme") == "first"
        for step in config.get("pretokenizers", [config])
    ):
        return False
    has_normalizer = tokenizer.normalizer is not None
    return not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and has_normalizer)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _split_texts(
    texts: pa.Array, split_fn: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray]:
    words = pa.array(
        [split_fn(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )
    return words.values, words.value_lengths().to_numpy()


def _get_char_class(splitter: PreTokenizer, char: str) -> int:
    """Infer a character's class by probing which characters the pre-tokenizer groups it with."""
    for probe, char_class in {"a": _LETTER, "1": _NUMBER, "!": _OTHER}.items():
        if len(splitter.pre_tokenize_str(probe + char)) == 1:
            return char_class
    return _BLANK


def _pre_token_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts and the end position. No pre-token crosses a boundary."""
    is_start = is_boundary.copy()
    # A class change starts a pre-token, which also includes a single preceding space.
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != SPACE)
    # Split off the last character of a whitespace run when more text follows.
    is_whitespace = classes == _BLANK
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for shift, letter in enumerate(suffix, 1):
            candidates = candidates[~is_boundary[candidates + shift]]
            candidates = candidates[code_points[candidates + shift] == ord(letter)]
        is_start[candidates + 1] = False
        is_start[candidates + 1 + len(suffix)] = True
    return is_start
