import random

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID, make_docs_df, make_edge_case_df
from tests.support import to_multiset, group_by_key
from threadkin.llm import queries
from threadkin.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit_decreasing,
    downsize_bins,
    pack,
    pack_documents,
)


def count_tokens(texts: dict[int, str | None], tokenizer_path: str) -> dict[int, int]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: len(encoding) + 1
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def check_packing_utilization(rows: list, token_counts: dict[int, int]) -> float:
    """Assert that chunks cover documents and sequences without gaps or overlaps; return the non-padding fraction."""
    chunks_by_doc, chunks_by_sequence = (
        group_by_key((row[key], row) for row in rows)
        for key in ("doc_id", "sequence_id")
    )
    assert chunks_by_doc.keys() == token_counts.keys() and len(set(rows)) == len(rows)
    for doc_id, chunks in chunks_by_doc.items():
        expected_chunks = [
            (start, min(8192, token_counts[doc_id] - start))
            for start in range(0, token_counts[doc_id], 8192)
        ]
        assert (
            sorted((chunk.token_start, chunk.n_tokens) for chunk in chunks)
            == expected_chunks
        )
    capacity = 0
    for chunks in chunks_by_sequence.values():
        end = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
            assert chunk.offset == end
            end += chunk.n_tokens
        length = min(length for length in SEQUENCE_LENGTHS if length >= end)
        assert {(chunk.sequence_tokens, chunk.sequence_length) for chunk in chunks} == {
            (end, length)
        }
        capacity += length
    return sum(token_counts.values()) / capacity


def test_query_packs_all_tokens_with_high_utilization(
    spark, sample_dir, sample_texts, byte_vocabulary
):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert (
        check_packing_utilization(rows, count_tokens(sample_texts, byte_vocabulary))
        > 0.99
    )
    assert len({row.sequence_length for row in rows}) > 1


def test_assigns_item_to_best_fit_bin():
    bins, offsets, bin_loads = best_fit_decreasing(np.array([8, 6, 3, 1]), {10: 1.0})
    assert (bins.tolist(), offsets.tolist(), bin_loads.tolist()) == (
        [0, 1, 1, 1],
        [0, 0, 6, 9],
        [8, 10],
    )


def test_selects_bin_capacity_by_cost_and_downsizes_to_fit():
    sizes = np.array([4, 4, 4, 4, 4])
    assert best_fit_decreasing(sizes, {4: 4.0, 8: 9.0})[2].tolist() == [4] * 5
    bin_loads = best_fit_decreasing(sizes, {4: 5.0, 8: 8.0})[2]
    assert (
        bin_loads.tolist()
        == downsize_bins(bin_loads, {4: 5.0, 8: 8.0}).tolist()
        == [8, 8, 4]
    )
    assert downsize_bins(np.array([3, 5]), {4: 5.0, 8: 8.0, 16: 7.0}).tolist() == [
        4,
        16,
    ]


def test_tie_breaking_and_pool_assignment_are_independent_of_partitioning(spark):
    rng = random.Random(2)
    token_counts = {
        doc_id: rng.choice([1, 100, 512, 700, 8192, 8193, 20_000])
        for doc_id in range(600)
    }
    token_counts_df = spark.createDataFrame(
        [*token_counts.items(), (600, 0), (601, None)], "doc_id long, n_tokens long"
    )
    rows = pack(token_counts_df, pool_pieces=100).collect()
    assert check_packing_utilization(rows, token_counts) > 0.97
    assert to_multiset(
        pack(token_counts_df.repartition(5), pool_pieces=100)
    ) == to_multiset(rows)


def test_handles_edge_cases_and_empty_input(spark, byte_vocabulary):
    assert check_packing_utilization(
        pack_documents(make_edge_case_df(spark), byte_vocabulary).collect(),
        count_tokens(EDGE_CASE_TEXTS_BY_ID, byte_vocabulary),
    )
    assert pack_documents(make_docs_df(spark, []), byte_vocabulary).count() == 0
