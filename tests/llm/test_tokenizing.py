from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from threadkin.llm.tokenizing import Encoder

FRAGMENTS = [
    *"ab sé.,'\n\t1Σ  ́\x1c\x85漢🙂",
    "  ",
    "'s",
    "the",
    " the",
    "<|endoftext|>",
]


def assert_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    actual = encoder.encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual.ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]
    assert actual.spans.tolist() == [
        list(span) for encoding in expected for span in encoding.offsets
    ]
    assert encoder.count(pa.array(texts)).tolist() == [
        len(encoding) for encoding in expected
    ]


@pytest.mark.parametrize("vocabulary", ["byte_vocabulary", "word_vocabulary"])
def test_splitting_on_word_boundaries_preserves_ids_and_offsets(
    request, vocabulary, sample_texts
):
    tokenizer_json = Path(request.getfixturevalue(vocabulary)).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json, offsets=True, memo_bytes=2000)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert_matches_tokenizer(
        encoder, tokenizer, [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert_matches_tokenizer(encoder, tokenizer, list(sample_texts.values())[:100])

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check_generated_texts(texts):
        assert_matches_tokenizer(encoder, tokenizer, texts)

    check_generated_texts()


def test_texts_are_not_split_when_tokenizer_merges_across_words(word_vocabulary):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    tokenizer.pre_tokenizer = None
    assert_matches_tokenizer(
        Encoder(tokenizer.to_str(), offsets=True),
        tokenizer,
        ["to get her, in to.\nday"],
    )
