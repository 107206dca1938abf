import zlib
from itertools import accumulate, groupby

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, make_edge_case_df
from tests.support import to_multiset
from threadkin.llm import queries
from threadkin.llm.sharding import assign_shards, write_shards


def reference_shards(rows: list[tuple], num_shards: int) -> list[tuple]:
    doc_sizes = sorted(
        (doc_id is not None, doc_id, len((text or "").encode()) + 1)
        for doc_id, text in rows
    )
    *start_offsets, total_bytes = accumulate(
        (size for *_, size in doc_sizes), initial=0
    )
    assignments = [
        (doc_id, size, start, (2 * start + size) * num_shards // (2 * total_bytes))
        for (_, doc_id, size), start in zip(doc_sizes, start_offsets, strict=True)
    ]
    return [
        (*row, slot)
        for _, shard_rows in groupby(assignments, lambda row: row[-1])
        for slot, row in enumerate(shard_rows)
    ]


def test_query_assigns_contiguous_balanced_shards(spark, sample_dir, sample_texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assignments = [
        (row.doc_id, row.size, row.start, row.shard, row.slot) for row in rows
    ]
    assert to_multiset(assignments) == to_multiset(
        reference_shards(list(sample_texts.items()), 8)
    )
    assert all(
        row.text_crc32 == zlib.crc32(sample_texts[row.doc_id].encode()) for row in rows
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(abs(size - sum(shard_sizes) / 8) for size in shard_sizes) <= max(
        row.size for row in rows
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_rows_across_many_partitions(spark, shards):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(
        assign_shards(make_edge_case_df(session), shards)
    ) == to_multiset(reference_shards(EDGE_CASE_ROWS, shards))


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = make_edge_case_df(spark)
    write_shards(docs_df, 3, tmp_path / "shards")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*")
    ) == to_multiset(docs_df)


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(make_docs_df(spark, []), 8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(make_docs_df(spark, []), 0)
