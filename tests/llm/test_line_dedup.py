import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS_BY_ID,
    make_docs_df,
    make_edge_case_df,
    make_random_text,
)
from tests.support import to_multiset
from threadkin.llm import queries
from threadkin.llm.line_dedup import (
    dedup_lines,
    find_repeated_runs,
    remove_repeated_lines,
)
from threadkin.llm.suffix_array import build_suffix_array


def reference_removed_lines(
    texts: dict[int, str], min_lines: int = 2, min_words: int = 5, min_copies: int = 5
) -> dict[int, list[int]]:
    """Return the positions of lines in previously seen windows, scanning in ID order. Assumes no blank lines."""
    seen, removed = set(), {}
    line_counts = Counter(
        line.strip() for text in texts.values() for line in text.split("\n")
    )
    for doc_id, text in sorted(texts.items()):
        lines = [line.strip() for line in text.split("\n")]
        duplicate_positions = set()
        for pos, line in enumerate(lines):
            allow_single_line = (
                len(line.split()) >= min_words or line_counts[line] >= min_copies
            )
            for width in {min_lines, 1 if allow_single_line else min_lines}:
                window = tuple(lines[pos : pos + width])
                if window in seen and len(window) == width:
                    duplicate_positions.update(range(pos, pos + width))
                seen.add(window)
        removed[doc_id] = sorted(duplicate_positions)
    return removed


def make_repetitive_sequences() -> list[list[int]]:
    rng = random.Random(7)
    base = rng.choices(range(4), k=70)
    edited = [base[:pos] + [5] + base[pos + 1 :] for pos in (3, 17, 40, 66)]
    return [
        base,
        base,
        *edited,
        [1] * 20,
        [1, 2] * 9,
        *(rng.choices(range(3), k=size) for size in range(1, 18)),
    ]


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    sequences = make_repetitive_sequences()
    rows = [
        (
            doc_id,
            pos,
            0,
            symbol,
            len(sequence),
            len(sequence) - pos,
            sequence[pos - 1] if pos else None,
        )
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    schema = "doc_id long, pos int, segment int, symbol long, length long, remaining int, before long"
    result = sorted(
        build_suffix_array(spark.createDataFrame(rows, schema)).collect(),
        key=lambda row: row.place,
    )
    suffixes = [sequences[row.doc_id][row.pos :] for row in result]
    assert [row.place for row in result] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in result] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


def test_multiline_runs_match_brute_force(strained):
    texts = {
        doc_id: "\n".join(f"line {n}" for n in sequence)
        for doc_id, sequence in enumerate(make_repetitive_sequences())
    }
    result = dedup_lines(make_docs_df(strained, texts), min_lines=6).collect()
    assert {row.doc_id: row.removed_lines for row in result} == reference_removed_lines(
        texts, min_lines=6
    )


def test_query_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_texts, written_plans
):
    with written_plans() as plans:
        result_df = queries.deduplicated_lines(spark, sample_dir)
    expected_removed = reference_removed_lines(sample_texts)
    expected_texts = {
        doc_id: "\n".join(
            line
            for pos, line in enumerate(text.split("\n"))
            if pos not in expected_removed[doc_id]
        )
        for doc_id, text in sample_texts.items()
    }
    assert (
        any(expected_removed.values())
        and {row.doc_id: row.text for row in result_df.collect()} == expected_texts
    )
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )


def test_maximal_runs_are_reported_once(spark):
    texts = [
        "x\na\nb\nc\ny",
        "a\nb\nc\nz",
        "q\na\nb\nc",
        "heading\nown",
        "heading\nother",
    ]
    assert to_multiset(find_repeated_runs(make_docs_df(spark, texts))) == to_multiset(
        [(0, 1, 3, 3)]
    )


def test_removes_blank_lines_in_duplicate_runs_and_keeps_short_lines(spark):
    passage = make_random_text(9, 50)
    texts = [
        f"a\nb\nhead\n{passage}",
        "\n\nhead\nnew\n  a \r\n\n\nb\n\nend\n",
        f"own\n{passage}\n\nhead",
        "a\nb",
    ]
    deduped_texts = {
        row.doc_id: row.text
        for row in dedup_lines(make_docs_df(spark, texts)).collect()
    }
    assert deduped_texts == {
        0: texts[0],
        1: "\n\nhead\nnew\nend\n",
        2: "own\nhead",
        3: "",
    }


def test_removes_single_duplicate_lines_unless_short_and_rare(spark):
    # Synthetic pages with a shared footer.
    passage = make_random_text(99, 40)
    pages = [make_random_text(seed, 8) for seed in range(30)]
    texts = [f"{page}\nContact us" for page in pages] + [
        f"Notes\none\n{passage}",
        f"{passage}\ntwo\nNotes",
        passage,
    ]
    deduped_texts = [
        row.text
        for row in dedup_lines(make_docs_df(spark, texts)).orderBy("doc_id").collect()
    ]
    assert deduped_texts == [texts[0], *pages[1:], texts[30], "two\nNotes", ""]


def test_single_line_match_does_not_mask_longer_run_with_same_start(spark):
    passage = make_random_text(9, 50)
    docs = make_docs_df(spark, [f"{passage}\na", f"{passage}\na", f"{passage}\nb"])
    assert {row.doc_id: row.removed_lines for row in dedup_lines(docs).collect()} == {
        0: [],
        1: [0, 1],
        2: [0],
    }
    assert to_multiset(find_repeated_runs(docs)) == to_multiset(
        [(0, 0, 1, 3), (0, 0, 2, 2)]
    )


def test_preserves_columns_and_drops_only_exact_duplicate_in_edge_cases(spark):
    docs = make_edge_case_df(spark)
    result_df = remove_repeated_lines(docs)
    rows = result_df.collect()
    assert result_df.columns == docs.columns and {row.line for row in rows} == {"clash"}
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        item for item in EDGE_CASE_TEXTS_BY_ID.items() if item[0] != 9
    )


def test_handles_empty_input_and_rejects_invalid_min_lines(spark):
    assert dedup_lines(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        dedup_lines(make_docs_df(spark, []), min_lines=0)
