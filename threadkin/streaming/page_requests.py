"""Streaming step that answers page requests with a point-in-time view of a user's top neighbors.

A response reflects the comments that arrived before the request's slot, its ``cutoff``. Requests are buffered
in a table until the comment stream reaches that slot, so results do not depend on which stream is ahead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.times import to_slot_start
from threadkin.operators.joins import build_key_filter, lookup_join
from threadkin.operators.neighbors import top_neighbors
from threadkin.storage.scratch import checkpoint
from threadkin.storage.store import Table
from threadkin.streaming.edges import update_member_history
from threadkin.streaming.job import HistoryReader, MicroBatch

PENDING_REQUESTS = Table(
    "waiting_requests", "request_id bigint, user_name string, cutoff bigint"
)
RESPONSES = Table(
    "answers",
    "request_id bigint, rank bigint, user_name string, neighbor string, weight bigint",
)

_QUERY_KEY = ["user_name", "cutoff"]


def union_comments_and_requests(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Union both streams so that they share a checkpoint. Only requests have a non-null ``request_id``."""
    return feed.unionByName(requests, allowMissingColumns=True)


def answer_due_requests(
    history: HistoryReader, batch: MicroBatch, feed_has_ended: bool = False
) -> None:
    """Answer requests whose cutoff the comment stream has reached, or all requests if the feed has ended."""
    incoming_requests = batch.rows.filter(F.col("request_id").isNotNull())
    requests = batch.read(PENDING_REQUESTS).union(
        incoming_requests.select(
            "request_id", "user_name", to_slot_start("requested_at")
        )
    )

    latest_slot = F.greatest(
        F.max(to_slot_start("arrived_at")),
        F.lit(batch.notes.get("feed_slot")).cast("bigint"),
    )
    batch.notes["feed_slot"] = batch.rows.agg(latest_slot).first()[0]
    is_due = F.lit(feed_has_ended) | F.coalesce(
        F.col("cutoff") <= batch.notes["feed_slot"], F.lit(False)
    )
    batch.replace(PENDING_REQUESTS, requests.filter(~is_due))

    due_requests = requests.filter(is_due)
    snapshots = _get_members_as_of(due_requests, update_member_history(history, batch))
    batch.append(
        RESPONSES,
        lookup_join(
            due_requests,
            top_neighbors(snapshots, due_requests, by=["cutoff"]),
            _QUERY_KEY,
        ),
    )


def _get_members_as_of(requests: DataFrame, read_members: HistoryReader) -> DataFrame:
    """Return the members of the requested users' posts as of each cutoff.

    Historical members have a null slot and are always included.
    """

    def join_members_as_of(cutoffs: DataFrame, join_key: str) -> DataFrame:
        first_seen_slot = F.when(
            F.count_if(F.col("slot").isNull()) == 0, F.min("slot")
        ).alias("slot")
        members = (
            read_members(build_key_filter(cutoffs, join_key))
            .groupBy("url", "user_name")
            .agg(first_seen_slot)
        )
        return lookup_join(members, cutoffs, join_key).filter(
            "slot IS NULL OR slot < cutoff"
        )

    posts = checkpoint(
        join_members_as_of(requests.select(*_QUERY_KEY).distinct(), "user_name")
        .select("url", "cutoff")
        .distinct()
    )
    return checkpoint(
        join_members_as_of(posts, "url").select("cutoff", "url", "user_name")
    )
