"""Streaming jobs that maintain views of the feed. Each replays the stored feed in several micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadkin.plans.batch_layer import MEMBERS
from threadkin.queries.definitions import with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.sinks.serving import Folder
from threadkin.sources import schemas
from threadkin.sources.topic import decode_records, read_topic_stream
from threadkin.storage.store import Store
from threadkin.streaming import alerts, monitoring, page_requests, sessions, views
from threadkin.streaming.cache import LIVE_CACHE
from threadkin.streaming.job import StreamJob
from threadkin.streaming.live_layer import LiveLayer
from threadkin.streaming.replay import FeedReplayer, spans


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic into decoded and quarantine tables, and return each record with its status."""
    site = SiteDataset(spark, data_dir)
    replayer = FeedReplayer(site.topic)
    job = StreamJob(
        spark, site.output("decoded"), [views.log_decoded, views.quarantine_rejected]
    )
    replayer.run(
        job, "arrived_at", decode_records(read_topic_stream(spark, replayer.inbox))
    )
    rejected_df = job.read(views.QUARANTINE).withColumnRenamed("reason", "status")
    records_df = (
        job.read(views.DECODED_RECORDS)
        .selectExpr("*", "'ok' AS status")
        .unionByName(rejected_df, allowMissingColumns=True)
    )
    return records_df.select(
        "topic_partition",
        "topic_offset",
        "message_key",
        "status",
        *schemas.MESSAGE_SCHEMA.names
    )


DECODE_MESSAGES_SQL = with_common_ctes("""
    SELECT topic_partition, topic_offset, message_key, status, ok ->> 'author' AS author,
           ok ->> 'created_utc' AS created_utc, ok ->> 'subreddit' AS subreddit, ok ->> 'id' AS id,
           ok ->> 'body' AS body, ok ->> 'url' AS url, ok ->> 'title' AS title
    FROM (SELECT *, CASE WHEN status = 'ok' THEN doc END AS ok FROM messages)
""")


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and delay metrics for each 10-second window of arrival time."""
    return (
        SiteDataset(spark, data_dir)
        .streamed(monitoring.count_slot_figures, "arrival_no")
        .read(monitoring.SLOT_METRICS)
    )


STREAM_MICRO_BATCHES_SQL = with_common_ctes("""
    SELECT slot, count(*) AS messages, count(*) FILTER (is_kept) AS kept,
           count(DISTINCT author) FILTER (is_kept) AS users, count(DISTINCT url) FILTER (is_kept) AS posts,
           count(*) FILTER (time < slot) AS late, max(slot - time) FILTER (time < slot) AS max_delay
    FROM (SELECT *, url IS NOT NULL AND author <> '[deleted]' AS is_kept FROM feed) GROUP BY slot
""")


def stream_post_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest title of each post in the stream."""
    return (
        SiteDataset(spark, data_dir)
        .streamed(views.upsert_titles, "arrival_no", ["title"])
        .read(views.TITLES)
    )


STREAM_POST_TITLES_SQL = with_common_ctes("""
    SELECT url, title, arrival_no FROM live WHERE title IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY url)
""")


def stream_activity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each arriving comment to its user's list of posts and its post's list of users."""
    return (
        SiteDataset(spark, data_dir)
        .streamed(views.extend_lists, "arrival_no")
        .read(views.LISTS)
    )


STREAM_ACTIVITY_LISTS_SQL = with_common_ctes("""
    SELECT arrival_no, author AS user_name, url,
           row_number() OVER (PARTITION BY author ORDER BY arrival_no) - 1 AS user_position,
           row_number() OVER (PARTITION BY url ORDER BY arrival_no) - 1 AS post_position
    FROM live
""")


def stream_user_posts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live posts-by-user view."""
    site = SiteDataset(spark, data_dir)
    view_df = site.streamed(
        views.upsert_user_posts, "arrival_no", site.feed.columns
    ).read(views.USER_POSTS)
    return view_df.select(
        "user_name", "created_ms", "url", "subreddit", "title", "body"
    )


STREAM_USER_POSTS_VIEW_SQL = with_common_ctes("""
    SELECT author AS user_name, time * 1000 AS created_ms, url, subreddit, title, body
    FROM live WHERE time IS NOT NULL QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY author, time)
""")


def stream_post_users_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live users-by-post view."""
    site = SiteDataset(spark, data_dir)
    view_df = site.streamed(
        views.upsert_post_users, "arrival_no", site.feed.columns
    ).read(views.POST_USERS)
    return view_df.select(
        "url", "user_name", "created_ms", "subreddit", "title", "body"
    )


STREAM_POST_USERS_VIEW_SQL = with_common_ctes("""
    SELECT url, author AS user_name, time * 1000 AS created_ms, subreddit, title, body
    FROM live WHERE time IS NOT NULL QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY url, author)
""")


def stream_dedup_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered comments, keeping the first delivery of each."""
    site = SiteDataset(spark, data_dir)
    job = site.streamed(views.log_first_deliveries, "arrival_no", site.feed.columns)
    return job.read(views.DEDUPLICATED_COMMENTS).select(
        "id", "arrival_no", "author", "created_utc", "url", "title"
    )


STREAM_DEDUP_COMMENTS_SQL = """
    SELECT id, arrival_no, author, created_utc, url, title FROM live_comments
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)
"""


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six posts by distinct commenters in each one-minute sliding event-time window."""
    job = SiteDataset(spark, data_dir).streamed(
        monitoring.rank_trending_posts, "arrived_at"
    )
    return job.read(monitoring.TRENDING).drop("version")


STREAM_TRENDING_POSTS_SQL = with_common_ctes("""
    WITH counts AS (
        SELECT time // 10 * 10 - back AS window_start, url, count(DISTINCT author) AS users
        FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM live)
        WHERE floor(epoch(arrived_at)) - time <= 120 GROUP BY ALL)
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY users DESC, url) AS rank, url, users
    FROM counts QUALIFY rank <= 6
""")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's live comments, starting a new session after more than a minute of inactivity."""
    job = SiteDataset(spark, data_dir).streamed(sessions.update_sessions, "arrival_no")
    return job.read(sessions.SESSIONS).drop("version")


STREAM_USER_SESSIONS_SQL = with_common_ctes("""
    WITH gaps AS (
        SELECT *, time - lag(time) OVER (PARTITION BY author ORDER BY time) AS gap FROM live WHERE time IS NOT NULL),
    numbered AS (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY author ORDER BY time) AS session FROM gaps)
    SELECT author AS user_name, min(time) AS session_start, max(time) AS session_end,
           count(DISTINCT id) AS comments, count(DISTINCT url) AS posts
    FROM numbered GROUP BY author, session
""")


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts and users that account for at least 0.1% of the stream, using bounded state."""
    return monitoring.get_heavy_hitters(
        SiteDataset(spark, data_dir)
        .streamed(monitoring.count_frequent_items, "arrival_no")
        .store
    )


def stream_neighbor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert users when a close neighbor first comments on a post that is new to them."""
    site = SiteDataset(spark, data_dir)
    step = partial(
        alerts.alert_followers,
        site.stored_members,
        alerts.materialize_followers(site.stored_members(None)),
    )
    return site.streamed(step, "arrival_no", ["title"]).read(alerts.ALERTS)


STREAM_NEIGHBOR_ALERTS_SQL = with_common_ctes("""
    SELECT n.user_name, n.neighbor AS other_user, n.rank, c.url, c.title, c.arrival_no
    FROM closest n JOIN live c ON c.author = n.neighbor
    ANTI JOIN members m ON m.url = c.url AND m.author = n.user_name
    ANTI JOIN live own ON own.url = c.url AND own.author = n.user_name AND own.arrival_no < c.arrival_no
    QUALIFY c.arrival_no = min(c.arrival_no) OVER (PARTITION BY n.user_name, n.neighbor)
""")


def stream_request_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of page requests with each user's six nearest neighbors as of the request time."""
    site = SiteDataset(spark, data_dir)
    comment_replayer = FeedReplayer(site.narrow_feed())
    request_replayer = FeedReplayer(site.requests)
    step = partial(page_requests.answer_due_requests, site.stored_members)
    job = StreamJob(spark, site.output("requests"), [step])
    for comment_span, request_span in zip(
        spans(site.feed, "arrived_at"), spans(site.requests, "requested_at")
    ):
        comment_replayer.deliver(comment_span)
        request_replayer.deliver(request_span)
        job.catch_up(
            page_requests.union_comments_and_requests(
                comment_replayer.stream, request_replayer.stream
            )
        )
    if not job.read(page_requests.PENDING_REQUESTS).isEmpty():
        job.apply(
            [partial(step, feed_has_ended=True)],
            page_requests.union_comments_and_requests(
                comment_replayer.feed, request_replayer.feed
            ).limit(0),
        )
    return job.read(page_requests.RESPONSES)


STREAM_REQUEST_NEIGHBORS_SQL = with_common_ctes("""
    WITH joined AS (
        SELECT url, author, min(slot) AS slot
        FROM (SELECT url, author, -9000000000000 AS slot FROM history UNION ALL SELECT url, author, slot FROM live)
        GROUP BY ALL)
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, b.author DESC) AS rank,
           user_name, b.author AS neighbor, count(*) AS weight
    FROM page_requests JOIN joined a ON a.author = user_name JOIN joined b ON b.url = a.url AND b.author <> a.author
    WHERE greatest(a.slot, b.slot) < floor(epoch(requested_at) / 10) * 10
    GROUP BY request_id, user_name, b.author QUALIFY rank <= 6
""")


def stream_serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live weights, titles and lists to a cache on every micro-batch, and return the cache contents."""
    site = SiteDataset(spark, data_dir)
    cache = Folder(Store(spark, site.output("cache")))
    FeedReplayer(site.feed).run(
        LiveLayer(site.batch_layer([MEMBERS]), site.output("live"), cache=cache),
        "arrival_no",
    )
    return cache.read(LIVE_CACHE)


STREAM_SERVING_EXPORT_SQL = with_common_ctes("""
    SELECT 'live_weight' AS table_name, user_name AS row_key, neighbor AS item_key,
           CAST(m.weight - coalesce(h.weight, 0) AS VARCHAR) AS value
    FROM merged_adjacency m LEFT JOIN adjacency h USING (user_name, neighbor) WHERE m.weight > coalesce(h.weight, 0)
    UNION ALL SELECT 'live_title', url, '', title FROM live_titles
    UNION ALL SELECT 'live_user_list', author,
                     CAST(row_number() OVER (PARTITION BY author ORDER BY arrival_no) - 1 AS VARCHAR), url FROM live
    UNION ALL SELECT 'live_post_list', url,
                     CAST(row_number() OVER (PARTITION BY url ORDER BY arrival_no) - 1 AS VARCHAR), author FROM live
""")
