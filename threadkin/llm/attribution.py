"""Count tokens per field or section by encoding each document once and using its character offsets.

Tokenizing sections separately would miss tokens that span section boundaries, so the counts would
not sum to the token count used in training. With this approach they always do.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.llm.batches import lengths_to_offsets, concat_ranges, slice_batches
from threadkin.llm.frames import let, text_or_empty, select_texts
from threadkin.llm.tokenizing import EncodedBatch, broadcast_encoder

# How to assign a token that spans a boundary: to the section containing most of its characters (ties go
# to the earliest), its first character, or its last character.
ATTRIBUTION_RULES = ("majority", "first", "last")

_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, start long, end long, "
    "n_tokens long, n_crossing long, token_share double, doc_tokens long"
)


def count_by_paragraph(
    docs: DataFrame, tokenizer: str, rule: str = "majority"
) -> DataFrame:
    """Apply ``attribute_tokens`` to each text's ``lead`` (first sentence) and each following ``paragraph``.

    The lead never extends past the first line, and a paragraph ends at its line break. Both include their
    trailing space or line break. A null or empty text has an empty lead.
    """

    def build_sections(lines: Column) -> Column:
        first_line_parts = F.split(lines[0], r"(?<=[.!?] )", 2)
        remaining_lines = F.slice(lines, 2, F.size(lines))
        lengths = F.transform(
            F.concat(first_line_parts, remaining_lines), lambda part: F.length(part)
        )
        section_lengths = F.filter(lengths, lambda length, i: (i == 0) | (length > 0))
        return F.transform(
            section_lengths,
            lambda length, i: _section_struct(
                F.when(i == 0, "lead").otherwise("paragraph"), length
            ),
        )

    def restore_newlines(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda line, i: F.when(
                i < F.size(lines) - 1, F.concat(line, F.lit("\n"))
            ).otherwise(line),
        )

    return attribute_tokens(
        docs,
        let(let(F.split(text_or_empty(), "\n"), restore_newlines), build_sections),
        tokenizer,
        rule,
    )


def count_by_field(
    docs: DataFrame,
    fields: Sequence[str],
    tokenizer: str,
    separator: str = "\n\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate ``fields`` into one text and apply ``attribute_tokens`` with one section per field.

    Null fields are treated as empty. Each separator is reported as its own section.
    """
    values = [text_or_empty(field) for field in fields]
    separator_section = _section_struct(F.lit("separator"), F.lit(len(separator)))
    field_sections = [
        _section_struct(F.lit(field), F.length(value))
        for field, value in zip(fields, values, strict=True)
    ]
    sections = F.array(
        *[
            section
            for field in field_sections
            for section in (separator_section, field)
        ][1:]
    )
    concatenated = docs.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        sections.alias("sections"),
    )
    return attribute_tokens(concatenated, F.col("sections"), tokenizer, rule)


def attribute_tokens(
    docs: DataFrame, sections: Column, tokenizer: str, rule: str = "majority"
) -> DataFrame:
    """Return one row per input row and section, with token counts and ``start`` and ``end`` offsets in code points.

    ``sections`` is an array of contiguous ``(name, length)`` spans starting at offset 0. They are clipped to
    the text length. Any remaining text, or a text with no sections, becomes a section with a null name.

    ``n_tokens`` counts whole tokens, assigning those that span a boundary according to ``rule``; ``n_crossing``
    is how many of them span one. ``token_share`` instead prorates such tokens by character overlap. Both
    ``n_tokens`` and ``token_share`` sum to ``doc_tokens``. Texts of any length are encoded whole, with no shuffle.

    A null text is treated as empty and has no tokens. Duplicate rows and rows with null IDs each produce
    their own output rows. Other columns are ignored, and empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, offsets=True)

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _attribute_batch(batch, encoder().encode(batch["text"]), rule)

    sections_col = sections.cast("array<struct<name string, length long>>").alias(
        "sections"
    )
    return select_texts(docs, sections_col).mapInArrow(
        attribute_partition, _COUNTS_SCHEMA
    )


def _section_struct(name: Column, length: Column) -> Column:
    return F.struct(name.alias("name"), length.alias("length"))


def _fit_sections_to_text(
    sections: list[dict] | None, text_length: int
) -> list[tuple[str | None, int]]:
    """Return ``(name, length)`` pairs, clipped or padded to cover the text exactly."""
    fitted, remaining = [], text_length
    for section in filter(None, sections or ()):
        fitted.append((section["name"], min(max(section["length"] or 0, 0), remaining)))
        remaining -= fitted[-1][1]
    return fitted if fitted and not remaining else [*fitted, (None, remaining)]


def _attribute_batch(
    batch: pa.RecordBatch, tokens: EncodedBatch, rule: str
) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide offsets so that one sorted interval join covers all texts."""
    text_lengths = pc.utf8_length(batch["text"]).to_numpy()
    doc_tokens = np.diff(tokens.bounds)
    sections_by_doc = list(
        map(_fit_sections_to_text, batch["sections"].to_pylist(), text_lengths.tolist())
    )
    names, lengths = zip(
        *(section for sections in sections_by_doc for section in sections), strict=True
    )
    section_counts = np.array([len(sections) for sections in sections_by_doc])
    doc_idx = np.repeat(np.arange(batch.num_rows), section_counts)
    text_offsets = lengths_to_offsets(text_lengths)
    section_offsets = lengths_to_offsets(np.array(lengths))

    # Attribute a token with an empty span, such as a trimmed space, to the preceding character.
    ends = np.maximum(tokens.spans[:, 1], 1)
    shift = np.repeat(text_offsets[:-1], doc_tokens)
    counts = _count_section_tokens(
        shift + np.minimum(tokens.spans[:, 0], ends - 1),
        shift + ends,
        section_offsets,
        rule,
    )
    section_columns = {
        "doc_id": batch["doc_id"].take(doc_idx),
        "section_no": concat_ranges(np.zeros_like(section_counts), section_counts),
        "section": pa.array(names, pa.string()),
        "start": section_offsets[:-1] - text_offsets[doc_idx],
        "end": section_offsets[1:] - text_offsets[doc_idx],
    }
    return pa.record_batch(
        section_columns | counts | {"doc_tokens": doc_tokens[doc_idx]}
    )


def _count_section_tokens(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
) -> dict[str, np.ndarray]:
    """Join token spans to the sections delimited by ``offsets`` and count tokens per section."""
    num_sections = len(offsets) - 1
    first = np.searchsorted(offsets, starts, "right") - 1
    last = np.searchsorted(offsets, ends, "left") - 1
    n_contained = np.bincount(first[first == last], minlength=num_sections)

    crossing = np.flatnonzero(first < last)
    sections_spanned = last[crossing] - first[crossing] + 1
    token_idx = np.repeat(crossing, sections_spanned)
    section_idx = concat_ranges(first[crossing], sections_spanned)
    overlap = np.minimum(ends[token_idx], offsets[section_idx + 1]) - np.maximum(
        starts[token_idx], offsets[section_idx]
    )
    majority = section_idx[
        np.lexsort((-overlap, token_idx))[lengths_to_offsets(sections_spanned)[:-1]]
    ]
    n_crossing = np.bincount(
        {"majority": majority, "first": first[crossing], "last": last[crossing]}[rule],
        minlength=num_sections,
    )
    shares = np.bincount(
        section_idx,
        overlap / (ends[token_idx] - starts[token_idx]),
        minlength=num_sections,
    )
    return {
        "n_tokens": n_contained + n_crossing,
        "n_crossing": n_crossing,
        "token_share": n_contained + shares.astype(float),
    }
