"""Tests that micro-batches and requests read only the data for their keys, regardless of table size."""

import json
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from threadkin.operators.joins import build_key_filter
from threadkin.plans.batch_layer import MEMBERS, BatchLayer
from threadkin.storage.store import Store, Table
from threadkin.streaming import edges
from threadkin.streaming.live_layer import LiveLayer


@pytest.fixture
def rows_read(spark, tmp_path):
    """Return a context manager that collects per-task input row counts for its jobs from a temporary event log."""
    spark_context = spark.sparkContext
    jvm = spark_context._jvm
    scala_context = spark_context._jsc.sc()
    event_log_conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def capture_row_counts():
        job_group, row_counts = uuid4().hex, []
        log_dir = jvm.java.net.URI(tmp_path.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            job_group, jvm.scala.Option.empty(), log_dir, event_log_conf
        )
        listener.start()
        scala_context.addSparkListener(listener)
        spark_context.setJobGroup(job_group, "measured")
        try:
            yield row_counts
        finally:
            spark_context.setLocalProperty("spark.jobGroup.id", None)
            scala_context.listenerBus().waitUntilEmpty(120_000)
            scala_context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in (tmp_path / job_group).read_bytes().splitlines()
        ]
        group_events = [
            event
            for event in events
            if event.get("Properties", {}).get("spark.jobGroup.id") == job_group
        ]
        stage_ids = {
            stage_id
            for event in group_events
            for stage_id in event.get("Stage IDs", ())
        }
        task_metrics = [
            event["Task Metrics"]
            for event in events
            if "Task Metrics" in event and event["Stage ID"] in stage_ids
        ]
        row_counts += [
            metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
        ]

    return capture_row_counts


def comments(spark, start_id, num_rows, on_posts_from=None):
    """Generate comments with a unique author per comment and two comments per post."""
    post_id_sql = f"(id - {start_id}) DIV 2 + {start_id if on_posts_from is None else on_posts_from}"
    df = spark.range(start_id, start_id + num_rows, numPartitions=1).selectExpr(
        "id AS arrival_no",
        "timestamp_seconds(id) AS arrived_at",
        "md5(string(id)) AS author",
        f"sha1(string({post_id_sql})) AS url",
    )
    placeholder_columns = (
        "id",
        "created_utc",
        "subreddit",
        "subreddit_id",
        "body",
        "title",
    )
    return df.withColumns(
        {**dict.fromkeys(placeholder_columns, F.lit("1")), "ups": F.lit(1)}
    )


def build_live_layer(spark, base_dir, num_history_rows, weighting):
    history_df = comments(spark, 0, num_history_rows).withColumnRenamed(
        "author", "user_name"
    )
    return LiveLayer(
        BatchLayer(spark, f"{base_dir}/batch").build(history_df, [MEMBERS]),
        f"{base_dir}/live",
        weighting,
    )


@pytest.mark.parametrize("weighting", ["distinct", "activity"])
def test_micro_batch_reads_do_not_scale_with_history_size(
    spark, tmp_path, rows_read, weighting
):
    read_totals = []
    for num_history_rows in (60_000, 600_000):
        live_layer = build_live_layer(
            spark, tmp_path / str(num_history_rows), num_history_rows, weighting
        )
        with rows_read() as row_counts:
            live_layer.process(comments(spark, 100, 12, on_posts_from=0), 0)
        read_totals.append(sum(row_counts))
        assert not live_layer.read(edges.GRAPH).isEmpty()
    assert 0 < read_totals[1] < 1.5 * read_totals[0] < 60_000


def test_long_running_stream_compacts_files_and_reads_by_key(
    spark, tmp_path, rows_read
):
    session = spark.newSession()
    session.conf.set("spark.threadkin.compactEvery", 3)
    live_layer = build_live_layer(session, tmp_path, 2, "distinct")
    for batch_id in range(9):
        live_layer.process(comments(session, 20_000 * (batch_id + 1), 20_000), batch_id)
    assert (
        len(
            {
                path.split("write=")[1][:33]
                for path in live_layer.read(edges.MEMBERS).inputFiles()
            }
        )
        == 1
    )

    with rows_read() as row_counts:
        live_layer.process(comments(session, 10, 4, on_posts_from=20_000), 9)
        user_filter = build_key_filter(
            comments(session, 20_000, 1).selectExpr("author AS user_name"), "user_name"
        )
        assert to_multiset(live_layer.adjacency(user_filter).select("weight")) == {
            (1,): 3
        }
    assert sum(row_counts) < 20_000


def test_key_filter_matches_thousands_of_special_character_keys_without_join(
    spark, tmp_path
):
    keys_df = spark.range(300_000).selectExpr(
        "concat(repeat('é🙂\\\\\\'${x} ', int(id % 3)), sha2(string(id), 256)) AS key"
    )
    store = Store(spark, str(tmp_path))
    table = Table("keys", "key string", ("key",))
    store.save(table, keys_df)
    lookup_keys_df = keys_df.filter("hash(key) % 150 = 0")
    result_df = store.read(table, build_key_filter(lookup_keys_df, "key"))
    assert (
        "Join" not in result_df._jdf.queryExecution().sparkPlan().toString()
        and to_multiset(result_df) == to_multiset(lookup_keys_df)
    )
