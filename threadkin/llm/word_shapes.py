"""Split batches of texts into lines of words, and represent each word by shape features rather than its text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadkin.llm.batches import lengths_to_offsets, strings_from_bytes, utf8_bytes
from threadkin.llm.crf import Sequences

# The model's only lexical features: words that often appear in or near PII, grouped by category.
CUE_WORDS = {
    "honorific": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "monsieur",
        "madame",
        "señor",
        "señora",
    ),
    "person": ("name", "patient", "customer", "signed", "attn"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "mobile",
        "fax",
        "call",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "secret": ("password", "passwd", "token", "secret", "api_key", "apikey", "bearer"),
    "account": ("ssn", "iban", "passport"),
    "street": ("street", "avenue", "ave", "road", "lane", "drive", "boulevard", "blvd"),
    "at": ("at",),
    "dot": ("dot",),
    "domain": ("com", "org", "net", "edu"),
    "is": ("is",),
}
EDGE_PUNCTUATION = ".,;:!?\"'()[]<>"

_CUES = [(word, category) for category, words in CUE_WORDS.items() for word in words]
_LENGTH_BUCKETS = (2, 4, 8, 12, 16, 20, 32)
_MAX_DIGITS = 20
_SHAPE_CHARS = 9

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_BYTE_CLASS = np.arange(256, dtype=np.uint8)
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("9")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


class Words(NamedTuple):
    """Each word's source ``row`` and ``start`` and ``end`` code point offsets, plus the words grouped into lines."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lines: Sequences


def extract_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, text_bounds = utf8_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    dict_encoded = strings_from_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    type_ids, type_features = _assign_word_types(dict_encoded.dictionary)
    line_bounds = np.unique(
        np.searchsorted(
            starts, np.append(np.flatnonzero(data == ord("\n")), text_bounds)
        )
    )
    lines = Sequences(
        type_ids[dict_encoded.indices.to_numpy()], np.diff(line_bounds), type_features
    )

    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_bounds))
    )
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    text_start = char_offsets[text_bounds][row_indices]
    return Words(
        row_indices,
        char_offsets[starts] - text_start,
        char_offsets[ends] - text_start,
        lines,
    )


def _assign_word_types(words: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
    """Return each word's type id and each type's features. A batch has only a few hundred distinct types."""
    data, bounds = utf8_bytes(words)
    classes = _BYTE_CLASS[data]
    is_run_start = np.ones(len(data), bool)
    is_run_start[1:] = classes[1:] != classes[:-1]
    is_run_start[bounds[:-1]] = True
    shapes = strings_from_bytes(
        classes[is_run_start], lengths_to_offsets(is_run_start)[bounds]
    ).dictionary_encode()
    cues = pa.array([word for word, _ in _CUES], pa.large_string())
    features = (
        shapes.indices.to_numpy(),
        pc.index_in(pc.ascii_lower(pc.ascii_trim(words, EDGE_PUNCTUATION)), cues)
        .fill_null(len(cues))
        .to_numpy(),
        np.minimum(
            np.diff(lengths_to_offsets(classes == ord("9"))[bounds]), _MAX_DIGITS
        ),
        np.searchsorted(_LENGTH_BUCKETS, pc.utf8_length(words).to_numpy(), "right"),
        pc.utf8_is_title(words).cast(pa.int8()).to_numpy(),
    )
    dims = (
        len(shapes.dictionary) + 1,
        len(cues) + 1,
        _MAX_DIGITS + 1,
        len(_LENGTH_BUCKETS) + 1,
        2,
    )
    codes, type_ids = np.unique(
        np.ravel_multi_index(features, dims), return_inverse=True
    )
    shape_names = shapes.dictionary.to_pylist()
    return type_ids, [
        _build_features(shape_names[shape], *rest)
        for shape, *rest in zip(*np.unravel_index(codes, dims), strict=True)
    ]


def _build_features(
    shape: str, cue_id: int, n_digits: int, length_bucket: int, is_title: int
) -> list[str]:
    """Build the CRF features for a word type.

    ``shape`` has one character per run of capitals, other letters, digits or identical symbols, e.g. ``Aa9.``.
    """
    core = shape.strip(EDGE_PUNCTUATION)
    return [
        f"core={core[:_SHAPE_CHARS]}",
        f"core={core[:_SHAPE_CHARS]},digits={n_digits}",
        f"first={shape[0]}",
        f"last={shape[-1]}",
        f"digit_runs={min(shape.count('9'), 5)}",
        f"colons={min(core.count(':'), 3)}",
        f"length={length_bucket}",
        f"title={is_title}",
        *(
            [f"cue={_CUES[cue_id][1]}", f"cue={_CUES[cue_id][1]},last={shape[-1]}"]
            if cue_id < len(_CUES)
            else ["cue=none"]
        ),
    ]
