"""Detect PII using regular expressions for standard formats and a conditional random field (CRF) for the rest.

The regexes match emails, IPv4 addresses, card numbers and international phone numbers. The CRF labels
each word using the word-shape features of its neighbors and detects any PII kind it was trained on. With
the built-in examples, these are names, street addresses, national phone numbers, obfuscated emails, IPv6
addresses, secrets and account numbers.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.llm.batches import arrow_schema, slice_batches
from threadkin.llm.crf import Crf, train
from threadkin.llm.frames import text_or_empty, select_texts
from threadkin.llm.word_shapes import EDGE_PUNCTUATION, extract_words

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 20_000

_NON_PII_LABEL = "O"
_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind string, start long, end long, by_pattern boolean>>"

Span = tuple[str, int, int]


def train_model(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Crf:
    """Train the CRF on short labelled passages with ``text`` and ``spans`` (``kind``, ``start``, ``end``) columns.

    Samples at most ``max_examples`` rows by hash. Null ``spans`` are treated as empty.
    """
    labelled = examples.select(text_or_empty().alias("text"), "spans")
    sample = labelled.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    words = extract_words(pa.array([example.text for example in sample], pa.string()))
    if not len(words.row):
        raise ValueError("the examples have no words to learn from")
    labels = [_NON_PII_LABEL] * len(words.row)
    offsets = np.searchsorted(words.row, np.arange(len(sample) + 1))
    for example, start, end in zip(sample, offsets, offsets[1:], strict=False):
        for span in example.spans or ():
            overlaps_span = (words.start[start:end] < span["end"]) & (
                words.end[start:end] > span["start"]
            )
            for position, word_idx in enumerate(start + np.flatnonzero(overlaps_span)):
                labels[word_idx] = f"{'I' if position else 'B'}-{span['kind']}"
    return train(words.lines, labels)


def find_personal_data(docs: DataFrame, model: Crf, redact: bool = False) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, sorted by start. Offsets are in code points, end-exclusive.

    Regex matches (``by_pattern``) are always kept, and different kinds may overlap. Predicted spans are
    added only if they overlap no regex match. With ``redact``, ``text`` has each span replaced by ``[KIND]``.

    Texts of any length are decoded in full, line by line, without a shuffle. Null text has no spans.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    schema_ddl = _FINDINGS_SCHEMA + (", text string" if redact else "")
    schema = arrow_schema(schema_ddl)

    def detect_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = batch.to_pylist()
            for row, model_spans in zip(
                rows, predict_spans(model, batch["text"]), strict=True
            ):
                row["spans"] = _merge_spans(
                    find_pattern_spans(row["text"]), model_spans
                )
                if redact:
                    row["text"] = _redact_spans(row["text"], row["spans"])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return select_texts(docs).mapInArrow(detect_pii, schema_ddl)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def predict_spans(model: Crf, texts: pa.Array) -> list[list[Span]]:
    """Predict the PII spans of each text with Viterbi decoding, trimming surrounding punctuation."""
    words = extract_words(texts)
    labels = model.viterbi(words.lines)
    is_pii = np.array([label != _NON_PII_LABEL for label in model.labels])
    spans_by_row = [[] for _ in range(len(texts))]
    prev_idx = None
    for word_idx in np.flatnonzero(is_pii[labels]).tolist():
        tag, kind = model.labels[labels[word_idx]].split("-", 1)
        spans, start = spans_by_row[words.row[word_idx]], int(words.start[word_idx])
        if tag == "I" and prev_idx == word_idx - 1 and spans and spans[-1][0] == kind:
            start = spans.pop()[1]
        spans.append((kind, start, int(words.end[word_idx])))
        prev_idx = word_idx
    return [
        _trim_spans(texts[row].as_py(), spans) if spans else spans
        for row, spans in enumerate(spans_by_row)
    ]


def _trim_spans(text: str, spans: list[Span]) -> list[Span]:
    trimmed = []
    for kind, start, end in spans:
        value = text[start:end].rstrip(EDGE_PUNCTUATION)
        # Keep a leading parenthesis if it is closed within the span, as in an area code.
        stripped = value.lstrip(
            EDGE_PUNCTUATION.replace("(", "") if ")" in value else EDGE_PUNCTUATION
        )
        if stripped:
            trimmed.append(
                (kind, start + len(value) - len(stripped), start + len(value))
            )
    return trimmed


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each domain; matching the local part first is quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    starts = [span[1] for span in pattern_spans]
    max_ends = [0, *accumulate((span[2] for span in pattern_spans), max)]
    added = [
        (kind, start, end, False)
        for kind, start, end in model_spans
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + added, key=lambda span: span[1]
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
