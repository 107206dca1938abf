"""Streaming jobs that maintain edge weights. Each replays the stored feed in several micro-batches."""

from datetime import datetime, timezone
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.operators.graph import merge_layers, adjacency_to_edges
from threadkin.operators.joins import likely_among
from threadkin.plans.batch_layer import ACTIVITY, EDGE_CHANGES, GRAPH, MEMBERS
from threadkin.queries.definitions import edges_sql, with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.streaming import edges
from threadkin.streaming.live_layer import LiveLayer, start_live_graph
from threadkin.streaming.replay import FeedReplayer, spans

_PLANNED_STOP = "stopping between the job's commit and the checkpoint's"


def _same_slot_edges_sql(activity: str) -> str:
    return f"""
        WITH n AS (SELECT slot, url, author, count(*) AS comments FROM {activity} GROUP BY ALL)
        SELECT slot, a.author AS user1, b.author AS user2, CAST(2 * sum(a.comments * b.comments) AS BIGINT) AS weight
        FROM n a JOIN n b USING (slot, url) WHERE a.author < b.author GROUP BY ALL"""


def _history_edges_sql(activity: str) -> str:
    return f"""
        SELECT least(a.author, b.author) AS user1, greatest(a.author, b.author) AS user2,
               CAST(sum(s.arrivals * a.comments * b.comments) AS BIGINT) AS weight
        FROM (SELECT author, count(*) AS arrivals FROM {activity} GROUP BY author) s
        JOIN members a ON a.author = s.author JOIN members b ON b.url = a.url GROUP BY ALL"""


def _build_live_graph_from_topic(site: SiteDataset, weighting: str) -> DataFrame:
    batch_layer = site.batch_layer([MEMBERS])
    output_path = site.output("live")
    replayer = FeedReplayer(site.topic)
    for range_filter in spans(site.topic, "arrived_at"):
        replayer.deliver(range_filter)
        query = start_live_graph(
            site.spark,
            replayer.inbox,
            batch_layer.store.root,
            output_path,
            weighting,
            interval=None,
        )
        query.awaitTermination()
    return (
        LiveLayer(batch_layer, output_path)
        .read(edges.GRAPH)
        .withColumnRenamed("weight", "live_weight")
    )


def stream_user_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live layer from raw messages, so that batch plus live weights match a full rebuild."""
    return _build_live_graph_from_topic(SiteDataset(spark, data_dir), "distinct")


STREAM_USER_GRAPH_SQL = with_common_ctes(f"""
    WITH together AS (SELECT url, author FROM history UNION SELECT url, author FROM topic)
    SELECT user1, user2, rebuilt.weight - coalesce(edges.weight, 0) AS live_weight
    FROM {edges_sql("together")} rebuilt LEFT JOIN edges USING (user1, user2) WHERE live_weight > 0
""")


def stream_user_graph_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live layer with activity weighting, where each comment adds weight to all its author's edges."""
    return _build_live_graph_from_topic(SiteDataset(spark, data_dir), "activity")


STREAM_USER_GRAPH_ACTIVITY_SQL = with_common_ctes(f"""
    SELECT user1, user2, CAST(sum(weight) AS BIGINT) AS live_weight
    FROM (({_same_slot_edges_sql("topic")}) UNION ALL BY NAME ({_history_edges_sql("topic")}))
    WHERE user1 < user2 GROUP BY ALL
""")


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery: inject a failure into the live job, restart it, and return per-user totals.

    The job fails after committing a micro-batch but before Spark commits the checkpoint, with more input
    pending. On restart, Spark therefore replays that micro-batch before processing the remaining input.
    """
    site = SiteDataset(spark, data_dir)
    open_live_layer = partial(
        LiveLayer, site.batch_layer([MEMBERS]), site.output("live")
    )
    replayer = FeedReplayer(site.feed)
    initial_range, remaining_range = spans(site.feed, "arrival_no", 2)

    def inject_failure() -> None:
        replayer.deliver(remaining_range)
        raise InterruptedError(_PLANNED_STOP)

    replayer.deliver(initial_range)
    try:
        open_live_layer().start(
            replayer.stream, interval=None, on_commit=inject_failure
        ).awaitTermination()
    except StreamingQueryException as exc:
        if _PLANNED_STOP not in str(exc):
            raise

    restarted_layer = open_live_layer()
    restarted_layer.catch_up(replayer.stream)
    return restarted_layer.user_totals()


STREAM_CHECKPOINT_RESUME_SQL = with_common_ctes("""
    SELECT author AS user_name, count(*) AS comments, count(DISTINCT url) AS posts,
           CAST((SELECT coalesce(sum(weight), 0) FROM merged_adjacency m WHERE m.user_name = author)
              - (SELECT coalesce(sum(weight), 0) FROM adjacency h WHERE h.user_name = author) AS BIGINT) AS live_weight
    FROM live GROUP BY author
""")


def live_layer_rollover(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2016, 1, 1, 0, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Stream up to ``at``, merge into the batch layer, stream the rest, and return edges whose weight increased."""
    site = SiteDataset(spark, data_dir)
    batch_layer = site.batch_layer([ACTIVITY, MEMBERS, GRAPH])
    live_layer = LiveLayer(batch_layer, site.output("live"))
    replayer = FeedReplayer(site.feed)

    replayer.deliver(F.col("arrived_at") < at)
    live_layer.catch_up(replayer.stream)
    live_layer = live_layer.roll_over()
    replayer.deliver(F.col("arrived_at") >= at)
    live_layer.catch_up(replayer.stream)

    join_keys = ["user1", "user2"]
    live_edges = live_layer.read(edges.GRAPH)
    changed_pairs = (
        batch_layer.read(EDGE_CHANGES)
        .select(*join_keys)
        .union(live_edges.select(*join_keys))
    )
    batch_edges = likely_among(
        adjacency_to_edges(batch_layer.store.scan(GRAPH)), changed_pairs, join_keys
    )
    return merge_layers(
        batch_edges.join(changed_pairs, join_keys, "left_semi"), live_edges
    ).drop("weight")


LIVE_LAYER_ROLLOVER_SQL = with_common_ctes(f"""
    WITH folded AS (
        SELECT url, author FROM history UNION SELECT url, author FROM live WHERE epoch(arrived_at) < 1451606760)
    SELECT user1, user2, coalesce(f.weight, 0) AS batch_weight, m.weight - batch_weight AS live_weight
    FROM merged_edges m LEFT JOIN {edges_sql("folded")} f USING (user1, user2) LEFT JOIN edges h USING (user1, user2)
    WHERE m.weight > coalesce(h.weight, 0)
""")


def stream_in_batch_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges between users who comment on the same post in the same ten-second arrival window."""
    return (
        SiteDataset(spark, data_dir)
        .streamed(edges.log_slot_edges, "arrived_at")
        .read(edges.SLOT_EDGES)
    )


STREAM_IN_BATCH_EDGES_SQL = with_common_ctes(_same_slot_edges_sql("live"))


def stream_running_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running total of same-window edge weights per user pair, with no state expiry."""
    return (
        SiteDataset(spark, data_dir)
        .streamed(edges.update_running_totals, "arrived_at")
        .read(edges.RUNNING_TOTALS)
    )


STREAM_RUNNING_WEIGHTS_SQL = with_common_ctes(f"""
    SELECT user1, user2, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS active_slots, max(slot) AS last_slot
    FROM ({_same_slot_edges_sql("live")}) GROUP BY user1, user2
""")


def stream_history_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming comment, add edge weight between its author and all commenters on their archived posts."""
    site = SiteDataset(spark, data_dir)
    return site.streamed(
        partial(edges.add_history_weights, site.stored_members), "arrival_no"
    ).read(edges.GRAPH)


STREAM_HISTORY_EDGES_SQL = with_common_ctes(_history_edges_sql("live"))


def stream_both_layer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_history_edges``, but using the author's earlier posts from both the archive and the feed."""
    site = SiteDataset(spark, data_dir)
    return site.streamed(
        partial(edges.add_both_layer_weights, site.stored_members), "arrived_at"
    ).read(edges.GRAPH)


STREAM_BOTH_LAYER_EDGES_SQL = with_common_ctes("""
    WITH n AS (
        SELECT -9000000000000 AS slot, url, author, comments FROM members
        UNION ALL SELECT slot, url, author, count(*) FROM live GROUP BY ALL),
    walks AS (
        SELECT c.slot, n.url, c.author, sum(n.comments) AS comments
        FROM live c JOIN n ON n.author = c.author AND n.slot < c.slot GROUP BY ALL)
    SELECT least(a.author, b.author) AS user1, greatest(a.author, b.author) AS user2,
           CAST(sum(a.comments * b.comments) AS BIGINT) AS weight
    FROM walks a JOIN n b ON b.url = a.url AND b.author <> a.author AND b.slot < a.slot GROUP BY ALL
""")


def stream_edge_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log exact edge weight deltas per ten-second window, split by the source of the other user's membership."""
    site = SiteDataset(spark, data_dir)
    return site.streamed(
        partial(edges.log_edge_sources, site.stored_members), "arrived_at"
    ).read(edges.EDGE_LOG)


STREAM_EDGE_DELTAS_SQL = with_common_ctes("""
    WITH joins AS (SELECT url, author, min(slot) AS slot FROM live ANTI JOIN members USING (url, author) GROUP BY ALL),
    everybody AS (FROM joins UNION ALL SELECT url, author, NULL FROM members)
    SELECT a.slot, least(a.author, b.author) AS user1, greatest(a.author, b.author) AS user2,
           count(*) FILTER (b.slot = a.slot) AS in_batch, count(*) FILTER (b.slot IS NULL) AS with_history,
           count(*) FILTER (b.slot < a.slot) AS with_earlier, count(*) AS weight
    FROM joins a JOIN everybody b ON a.url = b.url
    WHERE b.slot IS NULL OR b.slot < a.slot OR (b.slot = a.slot AND a.author < b.author) GROUP BY ALL
""")
