"""Batch tokenization with pre-token deduplication.

A tokenizer splits text into pre-tokens (roughly words) and encodes each independently, so the
underlying library only needs to encode the distinct pre-tokens. ``vocabularies`` implements both
steps for each tokenizer file format.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewright.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
)
from scorewright.llm.vocabularies import TokenizerDefinition, load_vocabulary

MAX_REMEMBERED_PRE_TOKENS = 2**19


def read_tokenizer(filename: str, directory: str | None = None) -> TokenizerDefinition:
    """Read a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.

    Relative paths are resolved against ``directory`` or ``TOKENIZER_DIR``. Raises ``ValueError`` if
    the tokenizer's pre-tokens cannot be encoded independently.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{filename} is neither a .json nor a .model file")
    definition = (
        path.read_text("utf-8") if path.suffix == ".json" else path.read_bytes()
    )
    load_vocabulary(definition)
    return definition


def lookup_indices(table: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in ``table``, or -1 if absent. Both must hold distinct strings."""
    key_indices = pc.index_in(table, keys).fill_null(len(keys)).to_numpy()
    positions = np.full(len(keys) + 1, -1)
    positions[key_indices] = np.arange(len(table))
    return positions[:-1]


class BatchTokenizer:
    """Produces the library's token ids without added special tokens, truncation or padding."""

    def __init__(self, definition: TokenizerDefinition):
        self._vocabulary = load_vocabulary(definition)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the per-text offsets."""
        chunks, counts = zip(
            *(
                self._vocabulary.split(texts[row_slice])
                for row_slice in slice_by_bytes(texts)
            )
        )
        return pa.concat_arrays(chunks), sizes_to_offsets(np.concatenate(counts))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens in each pre-token."""
        return pa.array(map(len, self._vocabulary.encode(pre_tokens)), pa.int32())

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as little-endian uint32."""
        ids = list(self._vocabulary.encode(pre_tokens))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), "<u4"), 4 * sizes_to_offsets(sizes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        positions = lookup_indices(self._known, dict_encoded.dictionary)
        cache_misses = dict_encoded.dictionary.filter(positions < 0)
        positions[positions < 0] = len(self._known) + np.arange(len(cache_misses))
        id_table = pa.concat_arrays([self._known_ids, self.ids_of(cache_misses)])
        if len(id_table) <= MAX_REMEMBERED_PRE_TOKENS:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                id_table,
            )
        data, pre_token_offsets = flatten_bytes(
            id_table.take(positions).take(dict_encoded.indices)
        )
        return data.view("<u4"), pre_token_offsets[text_offsets] // 4
