"""Streaming steps that monitor the feed's volume, latency, trending posts and heavy hitters."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.names import is_user
from threadkin.functions.times import (
    SLOT_SECONDS,
    parse_epoch_seconds,
    floor_to,
    to_slot_start,
)
from threadkin.operators.graph import PAGE_SIZE
from threadkin.operators.joins import build_key_filter
from threadkin.operators.ranking import latest_per_key, sum_per_key, top_per_group
from threadkin.storage.scratch import checkpoint
from threadkin.storage.store import Store, Table
from threadkin.streaming.job import MicroBatch

# Trending windows have this duration and slide by one slot. Comments that exceed the
# allowed lateness are excluded.
WINDOW_SECONDS = 60
ALLOWED_LATENESS_SECONDS = 120

# Counters per item kind. This bounds the undercount of any item to 1/2000 of the stream length.
MAX_FREQUENT_ITEM_COUNTERS = 2000

_SLOT_COUNT_COLUMNS = ("messages", "kept", "users", "posts", "late")


def _aggregate_slot_metrics(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _SLOT_COUNT_COLUMNS]
    return rows.groupBy("slot").agg(*sum_exprs, F.max("max_delay").alias("max_delay"))


SLOT_METRICS = Table(
    "slot_figures",
    "slot bigint, messages bigint, kept bigint, users bigint, posts bigint, late bigint, max_delay bigint",
    fold=_aggregate_slot_metrics,
)
SEEN_ITEMS = Table("sightings", "slot bigint, kind string, item string", ("slot",))
WINDOW_VISITORS = Table(
    "window_visitors",
    "window_start bigint, url string, user_name string",
    ("window_start",),
)
TRENDING = Table(
    "trending",
    "window_start bigint, rank bigint, url string, users bigint, version bigint",
    fold=partial(latest_per_key, key=["window_start", "rank"], version=["version"]),
)
FREQUENT_ITEMS = Table("frequent_items", "kind string, item string, comments bigint")


def count_slot_figures(batch: MicroBatch) -> None:
    """Update the message, user, post and delay metrics for each arrival slot.

    Slots are never finalized, so a message is counted regardless of partition lag. Users and posts are
    deduplicated within each slot and counted on first occurrence.
    """
    delay = to_slot_start("arrived_at") - parse_epoch_seconds("created_utc")
    message_metrics = batch.rows.select(
        to_slot_start("arrived_at").alias("slot"),
        F.lit(1).alias("messages"),
        (is_user("author") & F.col("url").isNotNull()).cast("int").alias("kept"),
        (delay > 0).cast("int").alias("late"),
        F.when(delay > 0, delay).alias("max_delay"),
    )
    incoming_items = batch.activity.selectExpr(
        "slot", "stack(2, 'user', user_name, 'post', url) AS (kind, item)"
    ).distinct()
    seen_items = batch.read(SEEN_ITEMS, build_key_filter(batch.activity, "slot"))
    new_items = checkpoint(
        incoming_items.join(seen_items, seen_items.columns, "left_anti")
    )
    batch.append(SEEN_ITEMS, new_items)
    item_metrics = new_items.selectExpr(
        "slot", "int(kind = 'user') AS users", "int(kind = 'post') AS posts"
    )
    batch.append(
        SLOT_METRICS,
        _aggregate_slot_metrics(
            message_metrics.unionByName(item_metrics, allowMissingColumns=True)
        ),
    )


def rank_trending_posts(batch: MicroBatch, k: int = PAGE_SIZE) -> None:
    """Update the top ``k`` posts by distinct users in each affected sliding window.

    Lateness is evaluated per comment. A watermark would let one future-dated comment close
    windows prematurely, and would make the result depend on micro-batch boundaries.
    """
    event_time = parse_epoch_seconds("created_utc")
    is_on_time = F.unix_seconds("arrived_at") - event_time <= ALLOWED_LATENESS_SECONDS
    last_window_start = floor_to(event_time, SLOT_SECONDS)
    window_starts = F.sequence(
        last_window_start - (WINDOW_SECONDS - SLOT_SECONDS),
        last_window_start,
        F.lit(SLOT_SECONDS),
    )
    comments = batch.comments.filter(
        is_user("author") & F.col("url").isNotNull() & is_on_time
    )
    visitors = checkpoint(
        comments.select(F.explode(window_starts), "url", "author")
        .toDF(*WINDOW_VISITORS.schema.names)
        .distinct()
    )

    stored_visitors = batch.read(
        WINDOW_VISITORS, build_key_filter(visitors, "window_start")
    )
    batch.append(
        WINDOW_VISITORS,
        visitors.join(stored_visitors, stored_visitors.columns, "left_anti"),
    )
    user_counts = (
        stored_visitors.union(visitors)
        .groupBy("window_start", "url")
        .agg(F.count_distinct("user_name").alias("users"))
    )
    top_posts = top_per_group(user_counts, ["window_start"], ["users desc", "url"], k)
    batch.append(TRENDING, top_posts.withColumn("version", F.lit(batch.version)))


def count_frequent_items(
    batch: MicroBatch, counters: int = MAX_FREQUENT_ITEM_COUNTERS
) -> None:
    """Maintain Misra-Gries summaries of posts and users, each with at most ``counters`` rows.

    The micro-batch's exact counts are added to the summary. If it then exceeds capacity, the count at rank
    ``counters + 1`` is subtracted from every count (Agarwal et al., "Mergeable Summaries", 2012).
    """

    def merge_summary(kind: str, column: str) -> DataFrame:
        incoming_counts = batch.activity.select(F.lit(kind), column, F.lit(1))
        stored_counts = batch.read(FREQUENT_ITEMS).filter(F.col("kind") == kind)
        merged_counts = sum_per_key(
            stored_counts.union(incoming_counts), ["kind", "item"]
        )
        top_items = checkpoint(
            merged_counts.orderBy(F.desc("comments"), "item").limit(counters + 1)
        )
        num_items, min_count = top_items.agg(F.count("*"), F.min("comments")).first()
        adjusted_count = F.col("comments") - (min_count if num_items > counters else 0)
        return top_items.withColumn("comments", adjusted_count).filter(
            F.col("comments") > 0
        )

    batch.replace(
        FREQUENT_ITEMS,
        merge_summary("post", "url").union(merge_summary("user", "user_name")),
    )
    batch.notes["comments"] = batch.notes.get("comments", 0) + batch.activity.count()


def get_heavy_hitters(store: Store, share: float = 0.001) -> DataFrame:
    """Return the posts and users guaranteed to account for at least ``share`` of all comments so far."""
    return store.read(FREQUENT_ITEMS).filter(
        F.col("comments") >= share * store.notes.get("comments", 0)
    )
