from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    make_random_text,
)
from tests.support import to_multiset, group_by_key
from threadkin.llm import queries
from threadkin.llm.attribution import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    count_by_field,
    count_by_paragraph,
)


def assert_matches_character_count(
    rows: list, texts: dict[int, str], tokenizer_path: str, rule: str
) -> None:
    """Check section token counts by mapping each character to its section and applying ``rule`` to each token."""
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    rows_by_doc = group_by_key((row.doc_id, row) for row in rows)
    for (doc_id, text), encoding in zip(texts.items(), encodings, strict=True):
        sections = sorted(rows_by_doc[doc_id], key=lambda row: row.section_no)
        char_to_section = [
            row.section_no for row in sections for _ in range(row.start, row.end)
        ]
        assert len(char_to_section) == len(text)
        counts = Counter()
        crossing_counts = Counter()
        shares = Counter()
        for start, end in encoding.offsets:
            section_ids = char_to_section[start:end]
            assigned_section = {
                "majority": max(section_ids, key=section_ids.count),
                "first": section_ids[0],
                "last": section_ids[-1],
            }[rule]
            counts[assigned_section] += 1
            crossing_counts[assigned_section] += section_ids[0] != section_ids[-1]
            shares.update(
                {
                    section: section_ids.count(section) / len(section_ids)
                    for section in set(section_ids)
                }
            )
        for row in sections:
            assert (row.n_tokens, row.n_crossing) == (
                counts[row.section_no],
                crossing_counts[row.section_no],
            )
            assert (
                row.doc_tokens == len(encoding)
                and abs(row.token_share - shares[row.section_no]) < 1e-6
            )


def test_query_matches_brute_force(spark, sample_dir, sample_texts, byte_vocabulary):
    rows = queries.section_token_counts(spark, sample_dir).collect()
    assert any(row.n_crossing for row in rows)
    assert_matches_character_count(rows, sample_texts, byte_vocabulary, "majority")


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_spanning_multiple_short_sections(
    spark, byte_vocabulary, rule
):
    texts = {
        0: "international understanding",
        1: make_random_text(1, 20),
        2: "é🙂",
        3: "",
    }
    sections = F.transform(
        F.lit([1, 0, 2, 2, -1, 3, 1, 7]), lambda length: F.struct(F.lit("part"), length)
    )
    rows = attribute_tokens(
        make_docs_df(spark, texts), sections, byte_vocabulary, rule
    ).collect()
    assert_matches_character_count(rows, texts, byte_vocabulary, rule)


def test_splits_sections_by_paragraph_and_field(spark, byte_vocabulary):
    spans_df = count_by_paragraph(
        make_docs_df(spark, ["One. Two.\n\nThree\n"]), byte_vocabulary
    ).select("section", "start", "end")
    assert to_multiset(spans_df) == to_multiset(
        [
            ("lead", 0, 5),
            ("paragraph", 5, 10),
            ("paragraph", 10, 11),
            ("paragraph", 11, 17),
        ]
    )
    posts_df = spark.createDataFrame(
        [(1, "Hello world", None)], "doc_id long, title string, text string"
    )
    counts_df = count_by_field(posts_df, ["title", "text"], byte_vocabulary).select(
        "section", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("title", 2), ("separator", 1), ("text", 0)]
    )


def test_handles_edge_cases_and_empty_input(spark, byte_vocabulary):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    rows = count_by_paragraph(make_edge_case_df(spark), byte_vocabulary).collect()
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.doc_tokens) for row in rows if row.section == "lead"
    ) == to_multiset(expected)
    assert sum(row.n_tokens for row in rows) == sum(count for _, count in expected)
    assert count_by_paragraph(make_docs_df(spark, []), byte_vocabulary).count() == 0
