import random
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_df,
    make_random_text,
)
from tests.support import to_multiset, get_executed_plan
from threadkin.llm import quality, queries
from threadkin.llm.blocklist import learn_blocked_words
from threadkin.llm.frames import read_table

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, keyed by the single rule that each one fails.
FAILING_TEXT_BY_RULE = {
    "too_short": "Far too short.",
    "repeated_windows": " ".join([make_random_text(1, 20)] * 2),
    "symbol_heavy": make_random_text(2, 40).replace(" ", "# "),
    "few_letters": " ".join(f"{number}" for number in range(100, 140)) + ".",
    "shouting": make_random_text(3, 40).upper(),
    "stuttering": " ".join(
        f"{word} {word}" for word in make_random_text(4, 20).split()
    ),
    "garbled": make_random_text(5, 40).replace("a", "�"),
    "blocked_words": "Zorblax! (zorblax) " + make_random_text(6, 40),
    "unfinished_lines": make_random_text(7, 40).rstrip("."),
}


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_metrics_and_labels(spark, sample_dir, sample_texts):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = [reference_metrics(*item) for item in sample_texts.items()]
    assert to_multiset(result_df.select(*METRIC_COLUMNS, "base_failed")) == to_multiset(
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected
    )
    labelled_df = result_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    assert result_df.where("base_failed AND kept").isEmpty()
    rejected_high_quality = labelled_df.where(
        "quality = 1 AND NOT base_failed AND NOT kept"
    ).collect()
    assert rejected_high_quality
    assert all(
        row.toxic and row.failed_bits & quality.RULE_BITS["blocked_words"]
        for row in rejected_high_quality
    )
    assert (
        labelled_df.where("quality = 0")
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        < 0.05
    )


def test_edge_case_metrics_need_no_python_udf_or_shuffle(spark, tmp_path):
    make_edge_case_df(spark).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    metrics_df = quality.compute_quality_metrics(docs_df)
    assert to_multiset(metrics_df.select(*METRIC_COLUMNS)) == to_multiset(
        reference_metrics(*row) for row in EDGE_CASE_ROWS
    )
    assert not re.search("Exchange|Python|Pandas|Arrow", get_executed_plan(metrics_df))
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "clash") for doc_id in (7, 8, 9, None, -5, -5, 99)
    )


def test_overlapping_ngrams_and_duplicate_lines(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f a b c d",
        "x\n\nx\n \n \nx \nx",
    ]
    expected = [reference_metrics(*item) for item in enumerate(texts)]
    assert to_multiset(
        quality.compute_quality_metrics(make_docs_df(spark, texts)).select(
            *METRIC_COLUMNS
        )
    ) == to_multiset(expected)


def test_repetition_counts_are_exact_with_small_vocabularies_and_hash_collisions(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "a", "b", "é", "\xa0", "\x85", *"   \t\n\v\f\r"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 900, 9)]
    texts += [" ".join(rng.choices("abc", k=size)) for size in range(100)]
    # With this many distinct n-grams, about nine pairs collide on the 33-bit hash.
    texts.append(" ".join(f"w{number}" for number in range(400_000)))
    expected = [reference_metrics(*item) for item in enumerate(texts)]
    assert to_multiset(
        quality.compute_quality_metrics(make_docs_df(spark, texts)).select(
            *METRIC_COLUMNS
        )
    ) == to_multiset(expected)


def test_terminal_punctuation_check_ignores_trailing_ascii_whitespace(spark):
    expected_by_text = {
        "one.\ntwo": 1,
        "one. two": 0,
        "one! \t\r\n\n«two»\v\f\n三。": 3,
        "one.\xa0": 0,
        " \n": 0,
        ".": 1,
    }
    metrics_df = quality.compute_quality_metrics(
        make_docs_df(spark, list(expected_by_text))
    )
    assert to_multiset(metrics_df.select("doc_id", "n_finished_lines")) == to_multiset(
        enumerate(expected_by_text.values())
    )


def test_rule_bitmasks_policies_and_ablations(spark):
    metrics_df = quality.compute_quality_metrics(
        make_docs_df(
            spark,
            [*FAILING_TEXT_BY_RULE.values(), "Zorblax " + make_random_text(8, 40)],
        ),
        blocked_words=["ZORBLAX"],
    )
    expected_bits = [quality.RULE_BITS[rule] for rule in FAILING_TEXT_BY_RULE]
    assert [row.failed_bits for row in metrics_df.orderBy("doc_id").collect()] == [
        *expected_bits,
        0,
    ]
    assert to_multiset(
        quality.compute_ablations(metrics_df).drop("regained_words")
    ) == to_multiset(
        (
            rule,
            rule in FAILING_TEXT_BY_RULE,
            rule in FAILING_TEXT_BY_RULE and rule in quality.STANDARD.fatal,
        )
        for rule in quality.RULES
    )
    changed_df = quality.compare_policies(
        metrics_df, quality.STANDARD, quality.STRICT
    ).where("kept_before != kept_after")
    assert to_multiset(changed_df) == to_multiset(
        [(True, False, 1, 40, quality.RULE_BITS["unfinished_lines"])]
    )


def test_learned_blocklist_filters_unlabelled_toxic_docs_without_false_positives(spark):
    # A quarter of the texts contain synthetic toxic words, and only the first half of the texts is labelled.
    texts = {
        n: f"The {make_random_text(n, 60)}" + " Zorblax, grümp!" * (n % 4 == 0)
        for n in range(400)
    }
    docs_df = make_docs_df(
        spark, texts | dict.fromkeys(range(400, 420), texts[0]) | {500: None}
    )
    label_rows = [
        (n, int(n % 4 == 0 or n >= 400)) for n in (*range(200), *range(400, 420), 500)
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (None, 1), (201, None)], "doc_id long, toxic int"
    ).coalesce(1)

    blocked_words = learn_blocked_words(docs_df, labels_df)

    assert blocked_words == ["grümp", "zorblax"]
    assert {
        row.doc_id
        for row in quality.filter_by_quality(
            docs_df, blocked_words=blocked_words
        ).collect()
    } == {n for n in texts if n % 4}
    assert (
        learn_blocked_words(docs_df, labels_df.where("toxic = 1"))
        == learn_blocked_words(docs_df, labels_df.limit(0))
        == []
    )


def test_min_support_drops_to_two_with_few_toxic_examples(spark):
    # The toxic words are synthetic.
    docs_df = make_docs_df(
        spark, ["zorblax grümp", "zorblax!", *(f"page {n}" for n in range(100))]
    )
    assert learn_blocked_words(
        docs_df, docs_df.selectExpr("doc_id", "doc_id < 2 AS toxic")
    ) == ["zorblax"]


def test_large_blocklist_is_not_truncated(spark):
    # The toxic words are synthetic.
    toxic_words = [
        "zor" + "".join(letters) for letters in product("abcdefghijk", repeat=3)
    ]
    docs_df = make_docs_df(
        spark, [f"{' '.join(toxic_words) if n < 5 else 'page'} {n}" for n in range(100)]
    )
    assert (
        learn_blocked_words(
            docs_df, docs_df.selectExpr("doc_id", "doc_id < 5 AS toxic")
        )
        == toxic_words
    )


def test_empty_table(spark):
    metrics_df = quality.compute_quality_metrics(make_docs_df(spark, []))
    assert metrics_df.count() == quality.compute_ablations(metrics_df).count() == 0
