"""Tests for streaming jobs under replays, crashes, restarts and arbitrary micro-batch boundaries."""

import json
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import run_domain_query, to_multiset, get_executed_plan, run_sql
from threadkin.operators.graph import adjacency_to_edges
from threadkin.plans import batch_layer
from threadkin.plans.batch_layer import BatchLayer
from threadkin.plans.front_end import (
    RECOMMENDATIONS,
    SOURCE_TABLES,
    serve_requests,
    read_merged_adjacency,
)
from threadkin.plans.recordings import publish_feed
from threadkin.queries.catalog import build_catalog
from threadkin.queries.definitions import edges_sql
from threadkin.queries.site import SiteDataset
from threadkin.queries.stream_graph import stream_checkpoint_resume
from threadkin.queries.stream_views import stream_heavy_hitters
from threadkin.sinks.serving import Folder
from threadkin.sources.topic import decode_records, read_topic_stream
from threadkin.storage.store import Store
from threadkin.streaming import (
    alerts,
    edges,
    monitoring,
    page_requests,
    sessions,
    views,
)
from threadkin.streaming.cache import LIVE_CACHE, lookup_cache_entries
from threadkin.streaming.job import StreamJob
from threadkin.streaming.live_layer import (
    OPTIONAL_STEP_FACTORIES,
    LiveLayer,
    start_live_graph,
)
from threadkin.streaming.replay import FeedReplayer, spans

# Steps whose output must not depend on arrival order, keyed by the query that defines the expected result.
STANDALONE_CASES = {
    "stream_post_titles": (views.upsert_titles, views.TITLES),
    "stream_user_posts_view": (views.upsert_user_posts, views.USER_POSTS),
    "stream_post_users_view": (views.upsert_post_users, views.POST_USERS),
    "stream_trending_posts": (monitoring.rank_trending_posts, monitoring.TRENDING),
    "stream_micro_batches": (monitoring.count_slot_figures, monitoring.SLOT_METRICS),
    "stream_user_sessions": (sessions.update_sessions, sessions.SESSIONS),
    "stream_in_batch_edges": (edges.log_slot_edges, edges.SLOT_EDGES),
    "stream_running_weights": (edges.update_running_totals, edges.RUNNING_TOTALS),
}
HISTORY_CASES = {
    "stream_both_layer_edges": (edges.add_both_layer_weights, edges.GRAPH),
    "stream_edge_deltas": (edges.log_edge_sources, edges.EDGE_LOG),
}
STATEFUL_CASES = {
    "stream_dedup_comments": (
        views.log_first_deliveries,
        views.DEDUPLICATED_COMMENTS,
        "arrival_no",
    ),
    "stream_micro_batches": (
        monitoring.count_slot_figures,
        monitoring.SLOT_METRICS,
        "arrived_at",
    ),
}


@pytest.fixture(scope="module")
def site(spark, awkward_dir):
    return SiteDataset(spark, awkward_dir)


def assert_matches_query(df, site, query_name):
    columns, expected = run_sql(site.data_dir, build_catalog()[query_name].sql)
    assert to_multiset(df.select(*columns)) == to_multiset(expected)


@pytest.mark.parametrize("name", [*STANDALONE_CASES, *HISTORY_CASES])
def test_out_of_order_replayed_and_empty_micro_batches_do_not_affect_results(
    site, tmp_path, name
):
    step, table = (STANDALONE_CASES | HISTORY_CASES)[name]
    make_job = partial(
        StreamJob,
        site.spark,
        str(tmp_path),
        [partial(step, site.stored_members) if name in HISTORY_CASES else step],
    )
    bucket = F.pmod(F.xxhash64("arrival_no"), F.lit(3))
    for batch_id, bucket_id in enumerate([2, -1, 0, 1]):
        for _ in range(2):
            make_job().process(site.feed.filter(bucket == bucket_id), batch_id)
    assert_matches_query(make_job().read(table), site, name)


@pytest.mark.parametrize("requests_first", [True, False])
def test_responses_do_not_depend_on_stream_arrival_order(
    site, tmp_path, requests_first
):
    events = page_requests.union_comments_and_requests(site.feed, site.requests)
    step = partial(page_requests.answer_due_requests, site.stored_members)
    job = StreamJob(site.spark, str(tmp_path), [step])
    for batch_id, is_request_batch in enumerate([requests_first, not requests_first]):
        job.process(
            events.filter(F.col("request_id").isNotNull() == is_request_batch), batch_id
        )

    assert 0 < job.read(page_requests.PENDING_REQUESTS).count() < site.requests.count()
    job.apply([partial(step, feed_has_ended=True)], events.limit(0))
    assert_matches_query(
        job.read(page_requests.RESPONSES), site, "stream_request_neighbors"
    )


def test_checkpoint_resume_replays_a_micro_batch(site, monkeypatch):
    batch_ids = []
    original_process = StreamJob.process
    monkeypatch.setattr(
        StreamJob,
        "process",
        lambda job, df, batch_id: (
            batch_ids.append(batch_id),
            original_process(job, df, batch_id),
        ),
    )
    stream_checkpoint_resume(site.spark, site.data_dir)
    assert batch_ids == [0, 0, 1]


@pytest.mark.parametrize("name", STATEFUL_CASES)
def test_stateful_streams_recover_from_crash_after_commit(site, tmp_path, name):
    step, table, order_col = STATEFUL_CASES[name]
    replayer = FeedReplayer(site.feed)
    make_job = partial(StreamJob, site.spark, str(tmp_path), [step])
    before_crash, after_crash = spans(site.feed, order_col, 2)

    def crash():
        raise InterruptedError

    replayer.deliver(before_crash)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        make_job().start(
            replayer.stream, interval=None, on_commit=crash
        ).awaitTermination()
    replayer.deliver(after_crash)
    make_job().catch_up(replayer.stream)
    assert_matches_query(make_job().read(table), site, name)


def test_live_job_stops_on_rollover_and_resumes_after_restart(site, tmp_path):
    batch = site.batch_layer(
        [batch_layer.ACTIVITY, batch_layer.MEMBERS, batch_layer.GRAPH]
    )
    replayer = FeedReplayer(site.topic)
    start_query = partial(
        start_live_graph,
        site.spark,
        replayer.inbox,
        batch.store.root,
        str(tmp_path),
        extras=(),
    )
    before_rollover, after_rollover = spans(site.topic, "arrived_at", 2)

    replayer.deliver(before_rollover)
    query = start_query(interval="200 milliseconds")
    query.processAllAvailable()
    LiveLayer(batch, str(tmp_path)).roll_over()
    replayer.deliver(after_rollover)
    with pytest.raises(StreamingQueryException, match="rolled over"):
        query.awaitTermination(60)
    start_query(interval=None).awaitTermination()

    weights = adjacency_to_edges(
        read_merged_adjacency(LiveLayer(batch, str(tmp_path)))
    ).select("user1", "user2", "weight")
    expected_sql = edges_sql(
        "(SELECT url, author FROM history UNION SELECT url, author FROM topic)"
    )
    assert to_multiset(weights) == to_multiset(
        run_domain_query(site.data_dir, f"FROM {expected_sql}")
    )


def test_late_messages_are_counted_regardless_of_partition_lag(site, tmp_path):
    job = StreamJob(site.spark, str(tmp_path), [monitoring.count_slot_figures])
    replayer = FeedReplayer(
        site.feed.withColumn(
            "arrived_at", F.expr("timestamp_seconds(1451606400 - 3600 * arrival_no)")
        )
    )
    replayer.run(job, "arrival_no")
    assert (
        job.read(monitoring.SLOT_METRICS).agg(F.sum("messages")).first()[0]
        == site.feed.count()
    )


def test_file_source_delivers_messages_in_write_order(spark, tmp_path):
    session = spark.newSession()
    topic_dir = tmp_path / "topic"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    message = dict.fromkeys(
        [
            "id",
            "name",
            "author",
            "created_utc",
            "subreddit",
            "subreddit_id",
            "ups",
            "body",
            "url",
        ],
        "1",
    )
    feed = (
        session.range(400)
        .toDF("arrival_no")
        .withColumns({name: F.lit(value) for name, value in message.items()})
    )
    publish_feed(
        feed.withColumn("title", F.expr("string(399 - arrival_no)")), str(topic_dir)
    )
    json_lines = [
        json.dumps(message | {"url": "2", "title": title})
        for title in ("Old title", "New title")
    ]
    (topic_dir / "more.txt").write_text("\r\n".join(json_lines))

    job = StreamJob(
        spark, str(tmp_path / "job"), [views.log_decoded, views.upsert_titles]
    )
    job.catch_up(decode_records(read_topic_stream(spark, str(topic_dir))))
    received = (
        job.read(views.DECODED_RECORDS)
        .filter("url = '1'")
        .orderBy("arrival_no")
        .collect()
    )
    assert [int(row.title) for row in received] == list(range(399, -1, -1))
    assert to_multiset(job.read(views.TITLES).select("url", "title")) == to_multiset(
        [("1", "0"), ("2", "New title")]
    )


def test_cache_handles_replay_pushes_down_key_filter_and_clears_on_rollover(
    site, tmp_path
):
    cache = Folder(Store(site.spark, str(tmp_path / "cache")))
    batch = site.batch_layer([batch_layer.ACTIVITY, batch_layer.MEMBERS])
    live = LiveLayer(batch, str(tmp_path / "live"), cache=cache)
    first_batch, second_batch = (
        site.feed.filter(predicate) for predicate in spans(site.feed, "arrival_no", 2)
    )

    def crash_after_export(_):
        raise InterruptedError

    live.process(first_batch, 0)
    with pytest.raises(InterruptedError):
        live.apply([*live.steps, crash_after_export], second_batch, batch_id=1)
    live.process(second_batch, 1)

    assert_matches_query(cache.read(LIVE_CACHE), site, "stream_serving_export")
    assert "EqualTo(row_key,bot)" in get_executed_plan(
        lookup_cache_entries(cache, "bot")
    )
    live.roll_over()
    assert cache.read(LIVE_CACHE).isEmpty()


def test_micro_batch_commits_are_atomic(site, tmp_path, failing_commit):
    live = LiveLayer(
        site.batch_layer([batch_layer.MEMBERS]), str(tmp_path), extras=["user_posts"]
    )
    with failing_commit():
        live.process(site.feed, 0)
    assert all(
        live.read(table).isEmpty()
        for table in (views.ACTIVITY, views.TITLES, edges.MEMBERS, edges.GRAPH)
    )

    live.process(site.feed, 0)
    assert_matches_query(live.adjacency(), site, "stream_graph_sink")
    assert to_multiset(
        live.read(views.QUARANTINE_UNTIMED).select("arrival_no")
    ) == to_multiset(
        run_domain_query(
            site.data_dir, "SELECT arrival_no FROM live WHERE time IS NULL"
        )
    )


def test_start_fails_when_tables_exist_without_checkpoint(site, tmp_path):
    job = StreamJob(site.spark, str(tmp_path), [views.upsert_titles])
    job.process(site.feed, 0)
    with pytest.raises(RuntimeError, match="missing"):
        job.start(FeedReplayer(site.feed).stream)


def test_rollovers_do_not_lose_or_duplicate_records(site, tmp_path, failing_commit):
    batch_root = site.batch_layer(
        [batch_layer.ACTIVITY, batch_layer.MEMBERS, batch_layer.GRAPH]
    ).store.root
    replayer = FeedReplayer(site.feed)

    def open_live_layer(weighting="distinct"):
        return LiveLayer(
            BatchLayer(site.spark, batch_root),
            str(tmp_path),
            weighting,
            extras=["lists"],
        )

    replayer.deliver(F.col("arrival_no") < 1000)
    open_live_layer("activity").catch_up(replayer.stream)
    with failing_commit():
        open_live_layer().roll_over()
    assert open_live_layer().generation == 0

    stale = open_live_layer()
    stale.roll_over()
    stale.roll_over()
    rolled_over = open_live_layer().roll_over()
    assert rolled_over.generation == 2
    assert all(
        rolled_over.read(table).isEmpty()
        for table in (views.ACTIVITY, views.TITLES, views.LISTS, edges.GRAPH)
    )

    replayer.deliver(F.col("arrival_no") >= 1000)
    open_live_layer().catch_up(replayer.stream)
    live = open_live_layer()
    weights = read_merged_adjacency(live).select("user_name", "neighbor", "weight")
    assert to_multiset(weights) == to_multiset(
        run_domain_query(site.data_dir, "FROM merged_adjacency")
    )
    stored_count = (
        live.batch.read(batch_layer.ACTIVITY).count()
        + live.read(views.ACTIVITY).count()
    )
    assert stored_count == site.history.count() + site.live.count()


def test_comments_in_both_layers_count_once_in_recommendations(site, tmp_path):
    live = site.both_layers(
        [*SOURCE_TABLES, batch_layer.ACTIVITY, batch_layer.GRAPH], "distinct"
    )
    assert live.complements_batch_graph

    null_cols = {
        name: F.lit(None).cast("bigint")
        for name in ("created_utc", "retrieved_on", "score", "controversiality")
    }
    live.batch.merge(
        site.live.withColumns(null_cols | {"year_month": F.lit("2016_01")}), "crawled"
    )

    assert not live.complements_batch_graph
    assert_matches_query(
        serve_requests(live, site.requests, str(tmp_path)).read(RECOMMENDATIONS),
        site,
        "recommend_posts",
    )


def test_optional_steps_share_one_stream_and_weighting_change_requires_rollover(
    site, tmp_path
):
    batch = site.batch_layer([batch_layer.MEMBERS])
    live = FeedReplayer(site.feed).run(
        LiveLayer(batch, str(tmp_path), extras=list(OPTIONAL_STEP_FACTORIES)),
        "arrival_no",
        deliveries=2,
    )

    for table, query_name in [
        (edges.EDGE_LOG, "stream_edge_deltas"),
        (edges.RUNNING_TOTALS, "stream_running_weights"),
        (alerts.ALERTS, "stream_neighbor_alerts"),
    ]:
        assert_matches_query(live.read(table), site, query_name)
    with pytest.raises(ValueError, match="roll it over"):
        LiveLayer(batch, str(tmp_path), "activity").process(site.feed, 2)


def test_heavy_hitters_on_sample_data_are_within_error_bound(spark, sample_dir):
    exact_counts = Counter(
        item
        for url, author in run_domain_query(sample_dir, "SELECT url, author FROM live")
        for item in (("post", url), ("user", author))
    )
    total = exact_counts.total() / 2
    estimates = {
        row[:2]: row.comments
        for row in stream_heavy_hitters(spark, sample_dir).collect()
    }
    max_error = total // (monitoring.MAX_FREQUENT_ITEM_COUNTERS + 1)
    assert {
        item for item, n in exact_counts.items() if n - max_error >= total / 1000
    } <= estimates.keys()
    assert all(
        max(exact_counts[item] - max_error, total / 1000) <= n <= exact_counts[item]
        for item, n in estimates.items()
    )


def test_frequent_items_have_bounded_state_and_error(spark, tmp_path):
    """The feed has one post that is always hot, one that is hot only at the start, and a long tail."""
    url_expr = "CASE WHEN id % 5 = 0 THEN 'steady' WHEN id < 400 THEN 'early' ELSE string(id DIV 3) END AS url"
    feed = spark.range(3000).selectExpr(
        "id AS arrival_no",
        "now() AS arrived_at",
        "id",
        "string(id) AS author",
        "'' AS created_utc",
        url_expr,
    )
    job = StreamJob(
        spark, str(tmp_path), [partial(monitoring.count_frequent_items, counters=20)]
    )
    for batch_id in range(3):
        job.process(feed.filter(F.expr("id DIV 1000") == batch_id), batch_id)
        assert job.read(monitoring.FREQUENT_ITEMS).count() <= 2 * 20

    estimates = {
        row.item: row.comments
        for row in monitoring.get_heavy_hitters(job.store, share=0.05).collect()
    }
    assert estimates.keys() == {"steady", "early"}
    assert (
        600 - 3000 / 21 <= estimates["steady"] < 600
        and 320 - 3000 / 21 <= estimates["early"] < 320
    )
