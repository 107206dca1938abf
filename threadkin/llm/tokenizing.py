"""Encode batches of full texts with a ``tokenizers`` vocabulary, caching the tokens of each distinct word.

Most tokenizers never merge across the start of a word. Splitting texts there and caching each piece's ids
gives exactly the same ids and offsets as encoding the full text, at a fraction of the cost.
Splitting is disabled for tokenizers that fail a check of this property on a probe text.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from threadkin.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    strings_from_bytes,
    utf8_bytes,
)

# Above this cache size, a worker evicts the most recently added half of its cached pieces.
MEMO_BYTES = 16 * 1024 * 1024

_PIECES_PER_CALL = 2000

# Leading bytes of non-whitespace characters. C2 and E1 to E3 are excluded because they can start non-ASCII spaces.
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_PROBE_TEXT = "It's one of the 12 345 tests, e.g.  of  www.example.com...\nNew line:\n\n\tin a café (été),\n- and so on. "


class EncodedBatch(NamedTuple):
    """Flattened tokens for a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    bounds: np.ndarray
    # Start and end of each token within its text, in code points. None unless offsets were requested.
    spans: np.ndarray | None


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def broadcast_encoder(
    spark: SparkSession, path: str, offsets: bool = False
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return an encoder getter for tasks. Only the driver needs the vocabulary file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], offsets)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` for Arrow string arrays."""

    def __init__(
        self, definition: str, offsets: bool = False, memo_bytes: int = MEMO_BYTES
    ):
        # Spark already runs a worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._offsets = offsets
        self._memo_bytes = memo_bytes
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.min_scalar_type(self.vocabulary_size - 1))
        self._bounds = np.zeros(1, np.int64)
        self._spans = np.zeros((0, 2), np.int32)
        self._cuts_words = True
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT])).ids.tolist() == expected.ids
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, text_bounds = self._pieces(texts)
        _, lengths = self._look_up(pieces)
        return np.diff(lengths_to_offsets(lengths)[text_bounds])

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Tokenize a batch of texts."""
        pieces, text_bounds = self._pieces(texts)
        starts, lengths = self._look_up(pieces)
        token_indices = concat_ranges(starts, lengths)
        spans = None
        if self._offsets:
            char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
            piece_offsets = char_offsets[:-1] - np.repeat(
                char_offsets[text_bounds[:-1]], np.diff(text_bounds)
            )
            spans = (
                self._spans.take(token_indices, axis=0)
                + np.repeat(piece_offsets.astype(np.int32), lengths)[:, None]
            )
        return EncodedBatch(
            self._ids.take(token_indices),
            lengths_to_offsets(lengths)[text_bounds],
            spans,
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pieces and return it with each text's bounds in that array."""
        data, text_bounds = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._cuts_words:
            inner = data[1:-1]
            spaces = np.flatnonzero(inner == ord(" ")) + 1
            is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = True
            punctuation = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
            is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
            newlines = np.flatnonzero(inner == ord("\n")) + 1
            is_isolated = (
                (data[newlines - 1] > 0x20)
                & (data[newlines - 1] < 0x7F)
                & _STARTS_WORD[data[newlines + 1]]
            )
            is_boundary[newlines[is_isolated] + 1] = True
        piece_bounds = np.flatnonzero(is_boundary)
        return strings_from_bytes(data, piece_bounds), np.searchsorted(
            piece_bounds, text_bounds
        )

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache offset and token count, populating the cache on a miss."""
        if self._known.nbytes > self._memo_bytes:
            self._forget_after(len(self._known) // 2)
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        slots = np.full(len(dict_encoded.dictionary), -1)
        hit_slots = np.flatnonzero(dict_indices >= 0)
        slots[dict_indices[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._known) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        starts = self._bounds[slots]
        indices = dict_encoded.indices.to_numpy()
        return starts.take(indices), (self._bounds[slots + 1] - starts).take(indices)

    def _learn(self, pieces: pa.Array) -> None:
        ids = [self._ids]
        spans = [self._spans]
        bounds = [self._bounds]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            tokens = self._tokenized(pieces.slice(start, _PIECES_PER_CALL))
            ids.append(tokens.ids)
            bounds.append(bounds[-1][-1] + tokens.bounds[1:])
            if self._offsets:
                spans.append(tokens.spans)
        self._known = pa.concat_arrays([self._known, pieces])
        self._ids, self._spans, self._bounds = (
            np.concatenate(ids),
            np.concatenate(spans),
            np.concatenate(bounds),
        )

    def _tokenized(self, pieces: pa.Array) -> EncodedBatch:
        """Tokenize pieces, appending each word-initial piece to the previous one to reduce per-string overhead."""
        data, bounds = utf8_bytes(pieces)
        second_byte = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        can_merge = (
            (data[bounds[:-1]] == ord(" "))
            & _STARTS_WORD[second_byte]
            & self._cuts_words
        )
        group_starts = np.append(0, np.flatnonzero(~can_merge[1:]) + 1)
        strings = strings_from_bytes(
            data, np.append(bounds[group_starts], bounds[-1])
        ).to_pylist()
        tokens = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )

        char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
        spans = np.fromiter(chain.from_iterable(tokens.offsets), np.int64).reshape(
            -1, 2
        )
        string_start = char_offsets[group_starts][np.array(tokens.word_ids, np.int64)]
        piece_indices = (
            np.searchsorted(char_offsets, string_start + np.maximum(spans[:, 1], 1)) - 1
        )
        spans = (spans + (string_start - char_offsets[piece_indices])[:, None]).astype(
            np.int32
        )
        piece_bounds = lengths_to_offsets(
            np.bincount(piece_indices, minlength=len(pieces))
        )
        return EncodedBatch(np.array(tokens.ids, self._ids.dtype), piece_bounds, spans)

    def _forget_after(self, count: int) -> None:
        """Evict all but the first ``count`` cached pieces, since frequent words tend to appear early."""
        self._known, self._bounds = (
            self._known.slice(0, count),
            self._bounds[: count + 1],
        )
        self._ids, self._spans = (
            self._ids[: self._bounds[-1]],
            self._spans[: self._bounds[-1]],
        )
