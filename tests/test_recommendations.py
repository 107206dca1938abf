"""Tests for random sampling, the two read paths over the layers, and the serving export."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import run_domain_query, to_multiset, group_by_key, run_sql
from threadkin.operators import recommend, sampling
from threadkin.operators.activity import get_deleted_ids
from threadkin.plans import batch_layer, serving
from threadkin.queries import archive, recommendations, stages
from threadkin.queries.site import SiteDataset
from threadkin.sinks.serving import ConnectorSink, Folder
from threadkin.storage.store import Store

BOTH_SITES = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def assert_roughly_uniform(counts: Counter, num_choices: int):
    mean = counts.total() / num_choices
    assert len(counts) <= num_choices
    assert all(
        abs(count - mean) <= 6 * math.sqrt(mean) + 6
        for count in [*counts.values(), *[0] * (num_choices - len(counts))]
    )


@BOTH_SITES
def test_assign_posts_samples_one_post_per_comment_uniformly(request, spark, data):
    data_dir = request.getfixturevalue(data)
    rows = archive.assign_posts(spark, data_dir).collect()

    pool = set(
        run_domain_query(
            data_dir,
            "SELECT pool_no, title, url FROM submissions ORDER BY pool_no LIMIT 3001",
        )
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        run_domain_query(
            data_dir,
            "SELECT DISTINCT id, author FROM archive WHERE author <> '[deleted]'",
        )
    )
    assert {row[2:] for row in rows} <= pool
    posts_by_comment_id = group_by_key((row.id, row.pool_no) for row in rows)
    assert_roughly_uniform(
        Counter(post for (post,) in posts_by_comment_id.values()), len(pool)
    )


def test_assign_posts_uses_first_pool_entries_regardless_of_row_order(
    spark, awkward_dir
):
    site = SiteDataset(spark, awkward_dir)
    ids_df = site.comments.select("id")
    assigned_df = sampling.assign_posts(ids_df, site.submissions, pool_size=5)
    assert to_multiset(assigned_df) == to_multiset(
        sampling.assign_posts(
            ids_df.repartition(7), site.submissions.orderBy("title"), pool_size=5
        )
    )
    assert {row.pool_no for row in assigned_df.collect()} == {0, 2, 4, 6, 8}


@BOTH_SITES
def test_cold_start_requests_get_six_stored_comments(request, spark, data):
    data_dir = request.getfixturevalue(data)
    rows = recommendations.fallback_recommendations(spark, data_dir).collect()

    cold_start_requests = run_sql(data_dir, stages.ROUTE_COLD_START_SQL)[1]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (request_id, draw)
        for request_id, _ in cold_start_requests
        for draw in range(1, 7)
    )
    assert {row[2:] for row in rows} <= set(
        run_domain_query(
            data_dir, "SELECT author || '*', url, title, body FROM history"
        )
    )
    assert to_multiset(rows) == to_multiset(
        recommendations.fallback_recommendations(spark, data_dir)
    )


def test_fallback_samples_uniformly_from_shared_pool(spark):
    history_df = spark.range(5000).selectExpr(
        "id",
        "0 AS retrieved_on",
        "'ann' AS user_name",
        "id AS url",
        "'' AS title",
        "'' AS body",
    )
    sampled_df = recommend.sample_fallback(
        spark.range(10_000).toDF("request_id"), history_df
    )
    assert_roughly_uniform(to_multiset(sampled_df.select("url")), 500)


def test_pages_from_stored_graphs_contain_recommendations_or_fallback(
    strained, awkward_dir
):
    pages = {
        row.request_id: json.loads(row.document)
        for row in stages.format_recommendations(strained, awkward_dir).collect()
    }

    expected = {
        request_id: []
        for (request_id,) in run_domain_query(
            awkward_dir, "SELECT request_id FROM page_requests"
        )
    }
    _, reference_rows = run_sql(awkward_dir, recommendations.RECOMMEND_POSTS_SQL)
    for request_id, _, _, other_user, url, title, is_fallback in sorted(reference_rows):
        if is_fallback:
            assert [entry["otherUser"][-1] for entry in pages.pop(request_id)] == [
                "*"
            ] * 6
            del expected[request_id]
        else:
            expected[request_id].append(
                {"otherUser": other_user, "URL": url, "title": title}
            )
    assert pages == expected


def test_reexport_after_merge_and_delete_matches_fresh_export(
    spark, awkward_dir, monkeypatch
):
    site = SiteDataset(spark, awkward_dir)
    monkeypatch.setattr(serving, "PAGE_ENTRIES", 10)
    layer = site.batch_layer(
        [batch_layer.ACTIVITY, *serving.SOURCES],
        site.history.filter("year_month < '2015_12'"),
    )
    reused_sink, fresh_sink = (
        Folder(Store(spark, site.output("serving"))) for _ in range(2)
    )

    serving.export_batch_layer(layer, reused_sink, reused_sink)
    layer.merge(site.history.filter("year_month = '2015_12'"), "december")
    layer.withdraw(get_deleted_ids(site.comments))
    for sink in (reused_sink, fresh_sink):
        serving.export_batch_layer(layer, sink, sink)

    for table in (*serving.WIDE_TABLES, serving.CACHE):
        assert to_multiset(reused_sink.read(table)) == to_multiset(
            fresh_sink.read(table)
        ), table.name
    cache = dict(reused_sink.read(serving.CACHE).collect())
    urls = [
        row.url
        for row in layer.read(batch_layer.USER_LISTS)
        .filter(F.col("user_name") == "bot")
        .orderBy("position")
        .collect()
    ]
    assert [
        url
        for page in range(math.ceil(len(urls) / 10))
        for url in json.loads(cache[f"posts:{page}:bot"])
    ] == urls


def test_connector_sink_forwards_rows_and_options(spark, tmp_path):
    cache_df = spark.sql("VALUES ('neighbor:ann', '2 bob')").toDF("key", "value")
    sink = ConnectorSink(
        spark, "json", {"path": str(tmp_path)}, key_option="key.column"
    )
    sink.upsert({serving.CACHE: cache_df})
    assert to_multiset(spark.read.json(str(tmp_path))) == to_multiset(cache_df)

    sink.synchronize({serving.CACHE: cache_df.withColumn("key", F.lit("neighbor:cat"))})
    assert to_multiset(spark.read.json(str(tmp_path))) - to_multiset(
        cache_df
    ) == to_multiset([("neighbor:cat", "2 bob"), ("neighbor:ann", None)])


def test_wide_table_primary_key_excludes_weight():
    columns = "user_name text, neighbor text, weight bigint, PRIMARY KEY (user_name, neighbor)"
    assert (
        f"CREATE TABLE IF NOT EXISTS site.edges ({columns});"
        in serving.build_create_statements("site")
    )
