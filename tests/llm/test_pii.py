"""All names, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, make_edge_case_df
from tests.support import to_multiset
from threadkin.llm import queries
from threadkin.llm.crf import CONTEXT_OFFSETS, Crf, Sequences, loss_gradients
from threadkin.llm.pii import (
    PATTERN_KINDS,
    find_personal_data,
    predict_spans,
    find_pattern_spans,
    train_model,
)
from threadkin.llm.pii_examples import generate_labelled_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- ()é07",
    "1.2",
    ".255",
    ".256",
    ".0001",
    "b.c",
    "@d.e",
    "4111 1111 1111 1111",
    "+1 555 0100",
    "٣",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(re.sub("[^0-9]", "", value))]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + position % 2)) for position, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def model(spark) -> Crf:
    return train_model(generate_labelled_examples(spark))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 4, 3])
    sequences = Sequences(rng.integers(0, 3, 14), lengths, [["a"], ["b"], ["a", "b"]])
    features = {"a": 0, "b": 1}
    emission = rng.normal(size=(len(CONTEXT_OFFSETS), 2, 3))
    transition = rng.normal(size=(4, 3))
    gold = rng.integers(0, 3, 14)

    def brute_force_tags_and_loss(emission, transition):
        scores = sequences.scores(sequences.indicators(features) @ emission)[
            np.argsort(sequences.tokens)
        ]
        best_tags, loss = [], 0.0
        for start, end in pairwise([0, *np.cumsum(lengths)]):
            path_scores = {
                path: scores[range(start, end), path].sum()
                + transition[(-1, *path[:-1]), path].sum()
                for path in product(range(3), repeat=end - start)
            }
            best_tags += max(path_scores, key=path_scores.get)
            loss += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(gold[start:end])]
            )
        return best_tags, loss

    best_tags, loss = brute_force_tags_and_loss(emission, transition)
    assert (
        Crf(["x", "y", "z"], features, emission, transition).viterbi(sequences).tolist()
        == best_tags
    )
    gold_one_hot = np.eye(3)[gold[sequences.tokens]]
    perturbations = [
        1e-6 * rng.normal(size=weights.shape) for weights in (emission, transition)
    ]
    gradients = loss_gradients(
        sequences, sequences.indicators(features), gold_one_hot, emission, transition
    )
    loss_delta = (
        brute_force_tags_and_loss(
            emission + perturbations[0], transition + perturbations[1]
        )[1]
        - loss
    )
    assert loss_delta == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-3
    )


def test_exact_span_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_labelled_examples(spark, count=1000, seed=1).collect()
    spans_per_example = predict_spans(
        model, pa.array([example.text for example in held_out])
    )
    predicted = {
        (i, *span) for i, spans in enumerate(spans_per_example) for span in spans
    }
    expected = {
        (i, *span) for i, example in enumerate(held_out) for span in example.spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_pii_in_unseen_sentences(spark, model):
    expected_by_text = {
        "Yesterday Dr. Orla Vennick moved to 48 Quillon Road, sadly.": "Yesterday Dr. [NAME] moved to [ADDRESS], sadly.",
        "🙂 Ring (555) 010-4477 or +44 20 7946 0000 today.": "🙂 Ring [PHONE] or [PHONE] today.",
        "Write to orla at mailhost dot org or orla@mail.example.": "Write to [EMAIL] or [EMAIL].",
        "Her SSN: 000-12-3456 and card 4111 1111 1111 1111.": "Her SSN: [ACCOUNT] and card [CARD].",
        "Version 2.0 came at noon on 2016-01-02. New York has 8,000 streets.": None,
    }
    rows = (
        find_personal_data(
            make_docs_df(spark, list(expected_by_text)), model, redact=True
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        redacted or original for original, redacted in expected_by_text.items()
    ]


def test_query_matches_reference_spans_and_ignores_plain_prose(
    spark, sample_dir, sample_texts
):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        spans = reference_spans(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans
        assert not row.spans or re.search("[0-9]", sample_texts[row.doc_id])


def test_edge_case_rows_and_empty_tables(spark, model):
    assert to_multiset(
        find_personal_data(make_edge_case_df(spark), model)
    ) == to_multiset((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)
    assert to_multiset(
        find_personal_data(make_docs_df(spark, [None]), model, redact=True)
    ) == to_multiset([(0, [], "")])
    assert find_personal_data(make_docs_df(spark, []), model).count() == 0
    with pytest.raises(ValueError):
        train_model(generate_labelled_examples(spark, count=0))
