import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID, make_docs_df, make_edge_case_df
from tests.support import to_multiset
from threadkin.llm import queries
from threadkin.llm.rans import RansCoder, scaled_frequencies
from threadkin.llm.token_files import (
    read_block_index,
    read_token_files,
    write_token_files,
)


def reference_token_ids(
    texts: dict[int, str | None], vocabulary_path: str, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path)
    doc_ids = sorted(texts)
    encodings = tokenizer.encode_batch(
        [texts[doc_id] or "" for doc_id in doc_ids], add_special_tokens=False
    )
    ids_per_doc = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    start_offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for doc_id, ids, start in zip(doc_ids, ids_per_doc, start_offsets, strict=False)
    ]


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 5000), st.integers(1, 70_000), st.floats(1.05, 6))
def test_rans_round_trip(count, alphabet_size, skew):
    symbols = np.random.default_rng(count).zipf(skew, count) % alphabet_size
    coder = RansCoder(scaled_frequencies(np.bincount(symbols, minlength=alphabet_size)))
    assert coder.decode(*coder.encode(symbols), count).tolist() == symbols.tolist()


def test_rans_encoded_size_is_near_entropy_bound():
    symbols = np.random.default_rng(0).zipf(1.2, 1_000_000) % 30_000
    counts = np.bincount(symbols)
    states, words = RansCoder(scaled_frequencies(counts)).encode(symbols)
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


def test_query_matches_reference_token_ids(
    spark, sample_dir, sample_texts, word_vocabulary
):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_ids(sample_texts, word_vocabulary, 2)
    ]
    assert to_multiset(queries.token_file_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_blocks_decode_independently_and_detect_corruption(
    spark, tmp_path, byte_vocabulary
):
    session = spark.newSession()
    output_dir = tmp_path / "token files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_edge_case_df(session),
        output_dir,
        byte_vocabulary,
        end_id=70_000,
        block_tokens=20,
    )
    expected = reference_token_ids(EDGE_CASE_TEXTS_BY_ID, byte_vocabulary, 70_000)
    assert to_multiset(read_token_files(session, output_dir)) == to_multiset(expected)

    index_df = read_block_index(session, output_dir)
    first_block = index_df.filter("start = 0").first()
    data = bytearray((output_dir / first_block.file).read_bytes())
    data[first_block.offset + first_block.n_bytes // 2] ^= 1
    (output_dir / first_block.file).write_bytes(data)
    assert to_multiset(
        read_token_files(session, output_dir, index_df.filter("start > 0"))
    ) == to_multiset(expected[first_block.n_docs :])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(session, output_dir, index_df).collect()


def test_empty_table(spark, tmp_path, word_vocabulary):
    write_token_files(
        make_docs_df(spark, []), tmp_path / "none", word_vocabulary, end_id=2
    )
    assert read_token_files(spark, tmp_path / "none").count() == 0
