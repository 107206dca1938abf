"""Streaming step that sessionizes each user's comments, splitting on inactivity gaps longer than a minute.

Spark's session windows require a watermark and do not support distinct counts. This step accepts
arbitrarily late comments, which may merge two stored sessions into one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadkin.functions.times import floor_to
from threadkin.operators.activity import filter_valid_timestamps
from threadkin.operators.joins import build_key_filter, lookup_join
from threadkin.operators.ranking import latest_per_key
from threadkin.storage.scratch import checkpoint
from threadkin.storage.store import Table
from threadkin.streaming.job import MicroBatch

SESSION_GAP_SECONDS = 60

# Each user's comments are stored and read in time buckets of this length.
_PERIOD_SECONDS = 600

_SESSION_KEY = ["user_name", "session_start"]
_SPAN_KEY = ["user_name", "span"]


def _get_current_sessions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each session, excluding tombstones.

    A tombstone has a null ``session_end`` and marks a session that was merged into another.
    """
    return latest_per_key(rows, _SESSION_KEY, ["version"]).filter(
        F.col("session_end").isNotNull()
    )


SESSION_COMMENTS = Table(
    "session_comments",
    "period bigint, user_name string, created_utc bigint, id string, url string",
    ("period",),
)
SESSIONS = Table(
    "sessions",
    "user_name string, session_start bigint, session_end bigint, comments bigint, posts bigint, version bigint",
    ("user_name",),
    _get_current_sessions,
)


def update_sessions(batch: MicroBatch, gap: int = SESSION_GAP_SECONDS) -> None:
    """Upsert the sessions that contain incoming comments, and write tombstones for those they supersede.

    Stored comments are read only for sessions adjacent to an incoming comment.
    """
    incoming_comments = filter_valid_timestamps(batch.activity).withColumn(
        "period", _hash_period_key(floor_to("created_utc", _PERIOD_SECONDS))
    )
    incoming_comments = incoming_comments.select(*SESSION_COMMENTS.schema.names)
    batch.append(SESSION_COMMENTS, incoming_comments)

    adjacent_sessions = checkpoint(
        _find_adjacent_sessions(
            batch.read(SESSIONS, batch.on_users), incoming_comments, gap
        )
    )
    periods = adjacent_sessions.withColumn(
        "since",
        _explode_time_buckets(
            F.col("session_start"), F.col("session_end"), _PERIOD_SECONDS
        ),
    )
    stored_comments = batch.read(
        SESSION_COMMENTS,
        build_key_filter(
            periods.withColumn("period", _hash_period_key("since")), "period"
        ),
    )
    combined_comments = stored_comments.withColumn("is_new", F.lit(False)).union(
        incoming_comments.withColumn("is_new", F.lit(True))
    )
    comments = combined_comments.withColumn("span", floor_to("created_utc", gap))
    changed_spans = checkpoint(_find_changed_spans(comments, gap))

    updated_sessions = (
        lookup_join(comments, changed_spans, _SPAN_KEY)
        .groupBy(*_SESSION_KEY, "session_end")
        .agg(
            F.count_distinct("id").alias("comments"),
            F.count_distinct("url").alias("posts"),
        )
    )
    old_starts = adjacent_sessions.selectExpr("user_name", "session_start AS old_start")
    superseded_sessions = (
        old_starts.withColumn("span", floor_to("old_start", gap))
        .join(changed_spans, _SPAN_KEY)
        .filter("old_start != session_start")
    )
    tombstones = superseded_sessions.selectExpr(
        "user_name", "old_start AS session_start"
    )
    changes = updated_sessions.unionByName(tombstones, allowMissingColumns=True)
    batch.append(SESSIONS, changes.withColumn("version", F.lit(batch.version)))


def _hash_period_key(period_start: Column | str) -> Column:
    return F.xxhash64("user_name", period_start)


def _explode_time_buckets(start: Column, end: Column, bucket_seconds: int) -> Column:
    """Explode the inclusive range from ``start`` to ``end`` into the start time of each overlapping bucket."""
    return F.explode(
        F.sequence(
            floor_to(start, bucket_seconds),
            floor_to(end, bucket_seconds),
            F.lit(bucket_seconds),
        )
    )


def _find_adjacent_sessions(
    sessions: DataFrame, incoming_comments: DataFrame, gap: int
) -> DataFrame:
    """Return the sessions within ``gap`` seconds of a span in which their user has a new comment."""
    padded_spans = sessions.withColumn(
        "span",
        _explode_time_buckets(
            F.col("session_start") - gap, F.col("session_end") + gap, gap
        ),
    )
    matched_spans = padded_spans.join(
        incoming_comments.withColumn("span", floor_to("created_utc", gap)),
        _SPAN_KEY,
        "left_semi",
    )
    return matched_spans.select(*_SESSION_KEY, "session_end").distinct()


def _find_changed_spans(comments: DataFrame, gap: int) -> DataFrame:
    """Return the spans of sessions that contain a new comment, each with its session's start and end.

    A span is a time bucket of ``gap`` seconds, so all its comments belong to one session. Windowing over spans
    instead of comments limits skew: each user's row count is bounded by the feed's duration in minutes.
    """
    spans = comments.groupBy(*_SPAN_KEY).agg(
        F.min("created_utc").alias("first"),
        F.max("created_utc").alias("last"),
        F.max("is_new").alias("is_new"),
    )
    user_window = Window.partitionBy("user_name").orderBy("span")
    exceeds_gap = F.col("first") - F.lag("last").over(user_window) > gap
    session_window = Window.partitionBy("user_name", "session")
    return (
        spans.withColumn("after_break", exceeds_gap)
        .withColumn("session", F.count_if("after_break").over(user_window))
        .select(
            *_SPAN_KEY,
            F.min("first").over(session_window).alias("session_start"),
            F.max("last").over(session_window).alias("session_end"),
            F.max("is_new").over(session_window).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )
