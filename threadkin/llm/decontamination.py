"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton over the benchmark's word n-grams."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.llm.batches import arrow_schema, slice_batches
from threadkin.llm.frames import broadcast_if_small, text_or_empty, select_texts
from threadkin.llm.sharding import prefix_sums
from threadkin.storage.scratch import materialize

WINDOW_WORDS = 10

# An automaton's memory footprint is up to 500 times the size of the benchmark text it indexes.
AUTOMATON_TEXT_BYTES = 1024 * 1024

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_FINDINGS_SCHEMA = (
    "doc_id long, row_key long, n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start long, end long, first_word long, end_word long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``spans`` for each input row.

    Each of a benchmark item's ``fields``, such as its question and answer, is split into word n-grams of
    ``ngram_size``. Shorter fields are matched whole. Matching ignores ASCII case and punctuation. A span is a
    maximal run of matched words, given as end-exclusive code point and word offsets into the original text.

    The corpus is scanned once, without a shuffle. A benchmark larger than ``automaton_bytes`` is split
    into chunks of that size, which takes one scan per chunk and produces the same result.

    Null and empty texts have no words in either input. Duplicate documents and null ids each get a row.
    Items that share an id count once, and a null item id is treated as an empty string. Other columns
    are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    return _compute_findings(docs, benchmark, fields, ngram_size, automaton_bytes).drop(
        "row_key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches, with all columns unchanged."""
    findings = _compute_findings(docs, benchmark, fields, ngram_size, automaton_bytes)
    hits = materialize(
        findings.filter("n_hit > 0").selectExpr(
            "doc_id AS hit_id", "row_key AS hit_key"
        )
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", _row_key())
    return keyed_docs.join(
        broadcast_if_small(hits), _hit_join_condition(), "left_anti"
    ).select("row.*")


def _compute_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    ngram_size: int,
    max_bytes: int,
) -> DataFrame:
    corpus = select_texts(docs, _row_key())
    *prior_chunks, last_chunk = _split_benchmark(benchmark, fields, max_bytes)
    if prior_chunks:
        hits = [
            materialize(_scan(corpus, chunk, ngram_size).filter("n_hit > 0"))
            for chunk in prior_chunks
        ]
        prior_hits = (
            reduce(DataFrame.union, hits)
            .distinct()
            .groupBy(F.col("doc_id").alias("hit_id"), F.col("row_key").alias("hit_key"))
            .agg(
                *[
                    F.flatten(F.collect_list(name)).alias(name)
                    for name in ("item_ids", "spans")
                ]
            )
        )
        corpus = corpus.join(prior_hits, _hit_join_condition(), "left")
    return _scan(corpus, last_chunk, ngram_size)


def _row_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("row_key")


def _hit_join_condition() -> Column:
    return F.expr("doc_id <=> hit_id AND row_key = hit_key")


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> list[DataFrame]:
    """Split the benchmark into (``item_id``, ``text``) chunks that exceed ``max_bytes`` by less than one item."""
    text = F.explode(F.array(*map(text_or_empty, fields)))
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text.alias("text")
    )
    with_sizes = items.withColumn(
        "size", F.octet_length(F.concat("item_id", "text")).cast("long") + 1
    )
    if with_sizes.agg(F.zeroifnull(F.sum("size"))).first()[0] <= max_bytes:
        return [items]
    with_offsets, n_bytes = prefix_sums(with_sizes, ["item_id", "text"], "size")
    return [
        with_offsets.filter(f"start DIV {max_bytes} = {i}").select(*items.columns)
        for i in range(-(-n_bytes // max_bytes))
    ]


def _scan(corpus: DataFrame, chunk: DataFrame, ngram_size: int) -> DataFrame:
    """Match the corpus against one benchmark chunk, merging in any existing ``item_ids`` and ``spans``."""
    broadcast_items = corpus.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in chunk.collect()]
    )
    schema = arrow_schema(_FINDINGS_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton(broadcast_items.value, ngram_size)
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [row | _match_document(automaton, row) for row in batch.to_pylist()],
                schema,
            )

    return corpus.mapInArrow(scan_partition, _FINDINGS_SCHEMA)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _to_match_string(words: list[bytes]) -> str:
    """Join and pad words with single spaces so only whole words match, decoding each byte as one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: Iterable[tuple[str, str]], ngram_size: int
) -> ahocorasick.Automaton:
    item_ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        if words := _words(text):
            for start in range(max(len(words) - ngram_size, 0) + 1):
                item_ids_by_pattern[
                    _to_match_string(words[start : start + ngram_size])
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _match_document(automaton: ahocorasick.Automaton, row: dict) -> dict:
    words = _words(row["text"])
    normalized_text = _to_match_string(words)
    item_id_sets = {frozenset(row.get("item_ids") or ())}
    hits = [(span["first_word"], span["end_word"]) for span in row.get("spans") or ()]
    prev_end = end_word = 0
    for end, (length, item_ids) in (
        automaton.iter(normalized_text) if len(automaton) else ()
    ):
        end_word += normalized_text.count(" ", prev_end, end)
        prev_end = end
        hits.append((end_word - length, end_word))
        item_id_sets.add(item_ids)

    word_spans = _merge_intervals(hits)
    char_offsets = (
        [match.span() for match in _WORD_PATTERN.finditer(row["text"])]
        if word_spans
        else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in word_spans),
        "item_ids": sorted(frozenset().union(*item_id_sets)),
        "spans": [
            (char_offsets[start][0], char_offsets[end - 1][1], start, end)
            for start, end in word_spans
        ],
    }


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
