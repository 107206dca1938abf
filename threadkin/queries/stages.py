"""Intermediate results of the larger jobs, for tracing the lineage of a recommendation or an edge."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadkin.operators import recommend
from threadkin.operators.activity import (
    authored,
    filter_source_files_since,
    filter_to_shared_posts,
    filter_lookback_month,
    build_comment_partitioner,
)
from threadkin.operators.graph import get_neighbors
from threadkin.operators.joins import likely_among
from threadkin.operators.neighbors import top_neighbors
from threadkin.plans import front_end, recordings
from threadkin.plans.batch_layer import GRAPH, MEMBERS
from threadkin.queries.definitions import with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.sources import schemas
from threadkin.sources.archive import get_valid_records
from threadkin.sources.lines import read_lines, read_numbered_lines
from threadkin.sources.recordings import parse_message_fields, explode_messages
from threadkin.sources.topic import decode_records, read_topic_stream
from threadkin.storage.scratch import materialize
from threadkin.streaming import views
from threadkin.streaming.job import StreamJob
from threadkin.streaming.live_layer import LiveLayer
from threadkin.streaming.replay import FeedReplayer

_MESSAGE_FIELDS = ", ".join(
    f"message ->> '{name}' AS {name}" for name in schemas.MESSAGE_SCHEMA.names
)


def drop_deleted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived comments with a null or deleted author and select the columns used downstream."""
    return SiteDataset(spark, data_dir).authored


_AUTHORED = """
    SELECT id, author AS user_name, year_month, time AS created_utc, link_id, retrieved_on, subreddit, subreddit_id,
           body, score, ups, controversiality
    FROM archive WHERE author <> '[deleted]'
"""

DROP_DELETED_AUTHORS_SQL = with_common_ctes(_AUTHORED)


def filter_from_month(
    spark: SparkSession, data_dir: str, from_month: str = "2015_11"
) -> DataFrame:
    """Return the comments that a refresh starting at ``from_month`` would read."""
    return authored(
        filter_source_files_since(SiteDataset(spark, data_dir).comments, from_month)
    )


FILTER_FROM_MONTH_SQL = with_common_ctes(f"{_AUTHORED} AND year_month >= '2015_11'")


def lookback_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2016, 1, 1, 0, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Return batch and live activity in the one-month lookback window ending at ``as_of``."""
    site = SiteDataset(spark, data_dir)
    activity = site.history.unionByName(site.live, allowMissingColumns=True)
    return filter_lookback_month(activity, as_of).select(
        "id", "user_name", "created_utc", "url", "title"
    )


LOOKBACK_WINDOW_SQL = with_common_ctes("""
    SELECT id, author AS user_name, time AS created_utc, url, title FROM (FROM history UNION ALL BY NAME FROM live)
    WHERE time > 1448928720 AND time <= 1451607120
""")


def scan_batch_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch snapshot that streaming jobs read: comment counts per post and user."""
    return SiteDataset(spark, data_dir).batch_layer([MEMBERS]).read(MEMBERS)


SCAN_BATCH_SNAPSHOT_SQL = with_common_ctes(
    "SELECT url, author AS user_name, comments FROM members"
)


def sink_user_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch layer's stored graph, with every edge in both directions."""
    return SiteDataset(spark, data_dir).batch_layer([MEMBERS, GRAPH]).read(GRAPH)


SINK_USER_GRAPH_SQL = with_common_ctes("FROM adjacency")


def stream_graph_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decoded feed and return the live layer's graph, with every edge in both directions."""
    site = SiteDataset(spark, data_dir)
    live_layer = LiveLayer(site.batch_layer([MEMBERS]), site.output("live"))
    FeedReplayer(site.feed).run(live_layer, "arrival_no")
    return live_layer.adjacency()


STREAM_GRAPH_SINK_SQL = with_common_ctes("""
    SELECT user_name, neighbor, m.weight - coalesce(h.weight, 0) AS weight
    FROM merged_adjacency m LEFT JOIN adjacency h USING (user_name, neighbor) WHERE m.weight > coalesce(h.weight, 0)
""")


def scan_bucketed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message in the recorded feeds, without the per-second rate limit applied when publishing."""
    messages = get_valid_records(
        explode_messages(
            read_numbered_lines(
                spark, SiteDataset(spark, data_dir).location("replay_lines")
            )
        )
    )
    return parse_message_fields(messages.select("line_id", "position", "payload"))


SCAN_BUCKETED_JSON_SQL = with_common_ctes(
    f"SELECT line_id, position, {_MESSAGE_FIELDS} FROM recorded"
)


def publish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the decoded feed's comments as JSON messages, then read back and parse the output."""
    site = SiteDataset(spark, data_dir)
    output_path = site.output("messages")
    recordings.publish_feed(site.feed, output_path)
    return parse_message_fields(
        read_lines(spark, output_path).selectExpr("raw_line AS payload")
    )


PUBLISH_COMMENTS_SQL = (
    f"SELECT {', '.join(schemas.MESSAGE_SCHEMA.names)} FROM live_comments"
)


def stream_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded feeds without a rate limit, consume the topic, and return the valid comments."""
    site = SiteDataset(spark, data_dir)
    topic = site.output("messages")
    recordings.publish_recordings(
        spark, site.location("replay_lines"), topic, site.output("quarantine"), None
    )
    job = StreamJob(
        spark, site.output("received"), [views.log_decoded, views.quarantine_rejected]
    )
    job.catch_up(decode_records(read_topic_stream(spark, topic)))
    return job.read(views.DECODED_RECORDS).select(*schemas.MESSAGE_SCHEMA.names)


STREAM_COMMENTS_SQL = with_common_ctes(f"""
    SELECT {_MESSAGE_FIELDS} FROM recorded
    WHERE list_has_all(json_keys(message), {schemas.MESSAGE_SCHEMA.names})
      AND (message ->> 'author') <> '[deleted]'
""")


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live comment with its post's latest title."""
    live_activity = SiteDataset(spark, data_dir).live
    enriched_activity = recommend.attach_titles(
        live_activity, recommend.latest_titles(live_activity)
    )
    return enriched_activity.select("arrival_no", "user_name", "url", "title")


ATTACH_TITLES_SQL = with_common_ctes("""
    SELECT arrival_no, author AS user_name, url, t.title FROM live LEFT JOIN live_titles t USING (url)
""")


def neighbor_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate posts from each requested user's top neighbors, across both layers."""
    return _get_neighbor_offers(SiteDataset(spark, data_dir))


_OFFERED = """
    SELECT o.url, n.user_name, n.rank, n.neighbor AS other_user, o.place, o.layer, o.title
    FROM merged_closest n SEMI JOIN page_requests USING (user_name) JOIN offers o ON o.author = n.neighbor
"""

NEIGHBOR_POSTS_SQL = with_common_ctes(_OFFERED)


def exclude_seen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate posts the user has not commented on. The first per neighbor becomes a recommendation."""
    site = SiteDataset(spark, data_dir)
    return recommend.filter_unseen(_get_neighbor_offers(site), site.all_members)


EXCLUDE_SEEN_POSTS_SQL = with_common_ctes(
    f"{_OFFERED} ANTI JOIN merged_members m ON m.url = o.url AND m.author = n.user_name"
)


def route_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start requests (no user name or no neighbors) that need fallback recommendations."""
    site = SiteDataset(spark, data_dir)
    return recommend.get_cold_start_requests(
        site.requests, filter_to_shared_posts(site.all_members)
    ).select("request_id", "user_name")


ROUTE_COLD_START_SQL = with_common_ctes("""
    SELECT request_id, r.user_name
    FROM page_requests r ANTI JOIN merged_closest n ON n.user_name = r.user_name AND n.user_name <> ''
""")


def format_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each page request from both layers, including fallback recommendations."""
    site = SiteDataset(spark, data_dir)
    layers = site.both_layers([*front_end.SOURCE_TABLES, GRAPH], "distinct")
    response_store = front_end.serve_requests(
        layers, site.requests, site.output("answers")
    )
    return front_end.build_response_pages(response_store, site.requests)


def two_hop_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full adjacency lists of the focus users and their neighbors, used to build ego graphs."""
    site = SiteDataset(spark, data_dir)
    one_hop_users = get_neighbors(site.members, site.focus_users).selectExpr(
        "explode(array(user_name, neighbor)) AS user_name"
    )
    return get_neighbors(site.members, materialize(one_hop_users))


TWO_HOP_NEIGHBORS_SQL = with_common_ctes("""
    FROM adjacency
    WHERE user_name IN (SELECT unnest([user_name, neighbor]) FROM adjacency SEMI JOIN focus_users USING (user_name))
""")


def _get_neighbor_offers(site: SiteDataset) -> DataFrame:
    neighbors = materialize(top_neighbors(site.all_members, site.requests))
    prefilter_to_neighbors = partial(
        likely_among,
        wanted=neighbors.selectExpr("neighbor AS user_name"),
        columns=["user_name"],
    )
    # Repartition so that comment ranking runs in separate tasks from the two sorts of the comment-to-post join.
    history = build_comment_partitioner(site.authored, "user_name").deal(
        prefilter_to_neighbors(site.history)
    )
    offers = recommend.build_layered_offers(
        history, prefilter_to_neighbors(site.live), recommend.latest_titles(site.live)
    )
    neighbor_offers = recommend.join_neighbor_offers(neighbors, offers)
    return neighbor_offers.select(
        "url", "user_name", "rank", "other_user", "place", "layer", "title"
    )
