import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    make_random_text,
)
from tests.support import to_multiset, group_by_key
from threadkin.llm import queries
from threadkin.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
EDGE_CASE_ITEMS = [
    (10, make_random_text(2, 14)),
    (9, make_random_text(2, 25)),
    (9, "ONE!"),
    (3, None),
    (4, "?!"),
    (None, make_random_text(3, 12)),
    (5, "école"),
]


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = group_by_key(
        (tuple(words[start : start + 10]), "" if item_id is None else str(item_id))
        for item_id, text in items
        if (words := reference_words(text))
        for start in range(max(len(words) - 9, 1))
    )
    results = []
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words, matched_positions, matched_ids = reference_words(text), set(), set()
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in reference_contamination(
            list(sample_texts.items()), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_overlap(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)


@pytest.mark.parametrize("automaton_bytes", [10_000, 150])
def test_handles_edge_cases_with_one_or_multiple_benchmark_shards(
    spark, automaton_bytes
):
    result_df = find_contamination(
        make_edge_case_df(spark),
        spark.createDataFrame(EDGE_CASE_ITEMS, BENCHMARK_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        reference_contamination(EDGE_CASE_ROWS, EDGE_CASE_ITEMS)
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "What is red?", "A rosé")],
        "item_id string, question string, answer string",
    )
    text = "🙂 So -- WHAT  is,\nred?! Not a rosés but (a rosé); somewhat is red."
    (row,) = find_contamination(
        make_docs_df(spark, [text]), benchmark_df, fields=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT  is,\nred",
        "a rosé",
    ]


def test_only_contaminated_rows_are_dropped(strained):
    docs = make_edge_case_df(strained)
    clean_df = drop_contaminated(
        docs, strained.createDataFrame([*EDGE_CASE_ITEMS, (6, "b")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df) == to_multiset(
        docs.filter("doc_id IN (-5, 0, 1, 2, 4, 6, 7) OR text = 'a'")
    )


def test_handles_empty_inputs(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert to_multiset(
        find_contamination(make_docs_df(spark, ["some words"]), empty_benchmark_df)
    ) == to_multiset([(0, 2, 0, [], [])])
    assert (
        find_contamination(
            make_docs_df(spark, []),
            spark.createDataFrame(EDGE_CASE_ITEMS, BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
