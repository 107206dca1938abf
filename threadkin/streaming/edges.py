"""Streaming steps that compute edge weights from incoming comments.

``history`` looks up the batch layer's members by key, so a micro-batch reads only the rows for the
relevant posts and users. Weights are stored as deltas and summed on read.
Results are independent of micro-batch boundaries and arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.operators import deltas
from threadkin.operators.activity import aggregate_members, build_user_posts_filter
from threadkin.operators.joins import (
    KeyFilter,
    build_key_filter,
    repartition_for_fanout,
)
from threadkin.operators.ranking import sum_per_key
from threadkin.storage.scratch import checkpoint
from threadkin.storage.store import Table
from threadkin.streaming.job import HistoryReader, MicroBatch

_EDGE_KEY = ["user1", "user2"]
_SLOT_KEY = ["slot"]
_RUNNING_TOTAL_COLUMNS = ("weight", "active_slots", "last_slot")


def _get_latest_totals(rows: DataFrame) -> DataFrame:
    """Return the latest totals per edge. Totals never decrease, so the maximum is the latest value."""
    return rows.groupBy(*_EDGE_KEY).agg(
        *[F.max(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS]
    )


def _sum_edge_weights(rows: DataFrame) -> DataFrame:
    """Sum the weights per edge.

    Range partitioning preserves the stored sort order, which compresses well in a shuffle, and still
    spreads a hot user's edges across partitions.
    """
    return sum_per_key(
        repartition_for_fanout(rows, _EDGE_KEY, rows.count(), in_ranges=True), _EDGE_KEY
    )


# Live post-user memberships, stored as comment counts per slot and micro-batch.
MEMBERS = Table(
    "members",
    "slot bigint, url string, user_name string, comments bigint",
    ("url",),
    also_by="user_name",
)
GRAPH = Table(
    "graph",
    "user1 string, user2 string, weight bigint",
    tuple(_EDGE_KEY),
    _sum_edge_weights,
    also_by="user2",
)
SLOT_EDGES = Table(
    "slot_edges",
    "slot bigint, user1 string, user2 string, weight bigint",
    ("slot",),
    partial(sum_per_key, key=_SLOT_KEY + _EDGE_KEY),
)
EDGE_LOG = Table(
    "edge_log",
    "slot bigint, user1 string, user2 string, in_batch bigint, with_history bigint, with_earlier bigint, weight bigint",
    fold=partial(sum_per_key, key=_SLOT_KEY + _EDGE_KEY),
)
RUNNING_TOTALS = Table(
    "running_totals",
    "user1 string, user2 string, weight bigint, active_slots bigint, last_slot bigint",
    ("user1",),
    _get_latest_totals,
)


def add_shared_posts(history: HistoryReader, batch: MicroBatch) -> None:
    """Increment a pair's weight per newly shared post, so batch plus live weight matches a full rebuild."""
    existing_members = history(batch.on_posts).unionByName(
        batch.read(MEMBERS, batch.on_posts).drop("slot")
    )
    comment_counts = checkpoint(
        deltas.compare_comment_counts(existing_members, log_members(batch))
    )
    batch.append(GRAPH, deltas.compute_shared_post_deltas(comment_counts))


def add_activity_weights(history: HistoryReader, batch: MicroBatch) -> None:
    """For each comment, increment all of its author's historical edges and its same-slot edges."""
    edge_deltas = _compute_history_deltas(
        history, batch.activity, _compute_same_slot_deltas(batch).drop("slot")
    )
    batch.append(GRAPH, edge_deltas.filter("user1 != user2"))


def add_history_weights(history: HistoryReader, batch: MicroBatch) -> None:
    """Append only the historical edge deltas of ``add_activity_weights``, including self-loops."""
    batch.append(
        GRAPH,
        _compute_history_deltas(history, batch.activity, per_post=True),
        folded=False,
    )


def add_both_layer_weights(history: HistoryReader, batch: MicroBatch) -> None:
    """For each comment, increment its author's edges from posts shared in history or in earlier slots."""
    incoming_members = checkpoint(log_members(batch))
    stored_recent_members = batch.read(MEMBERS).filter(
        F.col("slot") >= batch.first_slot
    )
    # Out-of-order data leaves stored comments in later slots undercounted, so recompute their deltas.
    later_members = stored_recent_members.filter(F.col("slot") > batch.first_slot)
    out_of_order = not later_members.isEmpty()
    affected_members = (
        incoming_members.unionByName(later_members)
        if out_of_order
        else incoming_members
    )

    def read_prior_members(key_filter: KeyFilter) -> DataFrame:
        return history(key_filter).unionByName(
            batch.read(MEMBERS, key_filter)
            .filter(F.col("slot") < batch.first_slot)
            .drop("slot")
        )

    recent_members = stored_recent_members.unionByName(incoming_members)
    post_filter = build_user_posts_filter(
        affected_members,
        lambda key_filter: read_prior_members(key_filter).unionByName(
            key_filter(recent_members).drop("slot")
        ),
    )
    prior_members = checkpoint(
        sum_per_key(read_prior_members(post_filter), ["url", "user_name"])
    )
    edge_deltas = deltas.compute_cross_layer_deltas(
        affected_members, prior_members, recent_members
    )
    if out_of_order:
        applied_deltas = deltas.compute_cross_layer_deltas(
            later_members, prior_members, stored_recent_members
        )
        edge_deltas = sum_per_key(
            edge_deltas.union(applied_deltas.withColumn("weight", -F.col("weight"))),
            _EDGE_KEY,
        )
    batch.append(GRAPH, edge_deltas)


def log_slot_edges(batch: MicroBatch) -> None:
    """Append edges between users who comment on the same post within the same slot."""
    batch.append(SLOT_EDGES, _compute_same_slot_deltas(batch))


def update_running_totals(batch: MicroBatch) -> None:
    """Append the slot edges and the new running totals of each changed edge. Totals never expire."""
    edge_deltas = checkpoint(_compute_same_slot_deltas(batch))
    batch.append(SLOT_EDGES, edge_deltas)

    logged_edges = (
        batch.read(SLOT_EDGES)
        .filter(F.col("slot") >= batch.first_slot)
        .withColumnRenamed("weight", "logged")
    )
    increments = edge_deltas.join(
        logged_edges, _SLOT_KEY + _EDGE_KEY, "left"
    ).selectExpr(
        *_EDGE_KEY, "weight", "int(logged IS NULL) AS active_slots", "slot AS last_slot"
    )
    stored_totals = batch.read(
        RUNNING_TOTALS,
        lambda rows: build_key_filter(edge_deltas, "user1")(rows).join(
            edge_deltas, _EDGE_KEY, "left_semi"
        ),
    )
    agg_exprs = [F.sum("weight"), F.sum("active_slots"), F.max("last_slot")]
    batch.append(
        RUNNING_TOTALS,
        increments.unionByName(stored_totals)
        .groupBy(*_EDGE_KEY)
        .agg(*agg_exprs)
        .toDF(*_EDGE_KEY, *_RUNNING_TOTAL_COLUMNS),
    )


def log_edge_sources(history: HistoryReader, batch: MicroBatch) -> None:
    """Log exact deltas per slot, split by the other user's source: same slot, earlier slot or history."""
    first_seen_slots = deltas.compare_first_seen_slots(
        history(batch.on_posts), batch.read(MEMBERS, batch.on_posts), log_members(batch)
    )
    edge_deltas = deltas.compute_deltas_by_source(checkpoint(first_seen_slots))
    batch.append(EDGE_LOG, edge_deltas)


def log_members(batch: MicroBatch) -> DataFrame:
    """Append the micro-batch's members and return them."""
    members = aggregate_members(batch.activity, _SLOT_KEY)
    batch.append(MEMBERS, members)
    return members


def update_member_history(history: HistoryReader, batch: MicroBatch) -> HistoryReader:
    """Append the micro-batch's members and return a reader over them and both layers.

    Historical rows have a null ``slot``.
    """
    incoming_members = log_members(batch)

    def read_members(key_filter: KeyFilter) -> DataFrame:
        live_members = batch.read(MEMBERS, key_filter).unionByName(
            key_filter(incoming_members)
        )
        return history(key_filter).unionByName(live_members, allowMissingColumns=True)

    return read_members


def _compute_same_slot_deltas(batch: MicroBatch) -> DataFrame:
    """Compute same-slot edge deltas, including stored members because a micro-batch may start mid-slot."""
    stored_members = batch.read(MEMBERS).filter(F.col("slot") >= batch.first_slot)
    return deltas.compute_same_slot_deltas(
        checkpoint(
            deltas.compare_comment_counts(stored_members, log_members(batch), _SLOT_KEY)
        )
    )


def _compute_history_deltas(
    history: HistoryReader,
    activity: DataFrame,
    extra_deltas: DataFrame | None = None,
    per_post: bool = False,
) -> DataFrame:
    incoming_comments = activity.withColumn("comments", F.lit(1))
    return deltas.compute_history_deltas(
        incoming_comments,
        history(build_user_posts_filter(activity, history)),
        extra_deltas,
        per_post,
    )
