import hashlib
import io

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID, make_edge_case_df, make_random_text
from tests.support import to_multiset
from threadkin.llm import queries
from threadkin.llm.warc import read_archive, read_index, write_archive

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def reference_records(pages: dict[int, str | None]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    return records


def test_query_round_trip(spark, sample_dir):
    pages = {
        page["page_id"]: page["html"]
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    }
    result_df = queries.warc_round_trip(spark, sample_dir).select(*REPORT_COLUMNS)
    assert to_multiset(result_df) == to_multiset(
        record[:-1] for record in reference_records(pages)
    )


def test_edge_case_rows_and_100_byte_revisit_threshold(strained, tmp_path):
    # A synthetic URL and payload that attempt WARC header injection.
    url = "http://a.example/é b\r\nWARC-Type: revisit"
    forged_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    extra_pages = dict(
        enumerate(["é" * 50] * 30 + ["y" * 99] * 2 + [forged_payload], start=200)
    )
    edge_case_df = make_edge_case_df(strained).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "lang": "url"}
    )
    extra_df = strained.createDataFrame(
        [(page_id, url, html) for page_id, html in extra_pages.items()], PAGES_SCHEMA
    ).coalesce(2)
    write_archive(
        edge_case_df.unionByName(extra_df, allowMissingColumns=True),
        tmp_path / "my pages",
        frame_bytes=2000,
    )
    records = (
        read_archive(strained, tmp_path / "my pages")
        .select(*REPORT_COLUMNS, "payload", "url")
        .collect()
    )
    assert to_multiset(record[:-1] for record in records) == to_multiset(
        reference_records(EDGE_CASE_TEXTS_BY_ID | extra_pages)
    )
    urls = {record.url for record in records if record.page_id in (0, 200)}
    assert urls == {
        "urn:page:0",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20revisit",
    }


def test_warc_file_is_standard_zstd_and_lookup_reads_only_required_frame(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, f"http://a.example/{n}", make_random_text(n, 100)) for n in range(40)],
        PAGES_SCHEMA,
    ).coalesce(1)
    write_archive(pages_df, tmp_path, frame_bytes=3000)
    (warc_path,) = tmp_path.glob("*.warc.zst")
    data = bytearray(warc_path.read_bytes())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(data), read_across_frames=True)
        .read()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response") == 40
    assert (
        len(decompressed) == read_index(spark, tmp_path).agg(F.sum("length")).first()[0]
    )

    data[40] ^= 0xFF
    warc_path.write_bytes(data)
    record_ids_df = (
        read_index(spark, tmp_path).filter("page_id = 25").select("record_id")
    )
    assert to_multiset(
        read_archive(spark, tmp_path, record_ids_df).select("payload")
    ) == to_multiset([(make_random_text(25, 100).encode(),)])
    with pytest.raises(PythonException, match="frame at byte 0"):
        read_archive(spark, tmp_path).collect()
    with pytest.raises(AnalysisException):
        write_archive(pages_df, tmp_path)


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), tmp_path)
    assert read_archive(spark, tmp_path).count() == 0
