"""Incremental edge weight updates for new or retracted comments, without rebuilding the graph.

A *member diff* has a row for every member of the affected posts, with a value ``before`` and ``after`` the change.
Only pairs with at least one changed side are generated, so the cost scales with the size of the change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.functions.columns import optimizer_barrier
from threadkin.functions.names import ordered_pair
from threadkin.operators.joins import (
    broadcast_if_small,
    build_key_filter,
    lookup_join,
    tiled_join,
)
from threadkin.operators.ranking import sum_per_key
from threadkin.operators.stripes import partition_stripes_by_user, measure_workload
from threadkin.storage.scratch import checkpoint

_PAIR_KEY = ["user1", "user2"]

# Sentinel first-seen slot for members who were on a post before the stream started.
_HISTORY_SLOT = -(2**62)


def compare_comment_counts(
    existing: DataFrame, changes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each member's comment count before and after applying ``changes``, whose counts may be negative."""
    keys = [*by, "url", "user_name"]
    combined = existing.selectExpr(
        *keys, "comments AS before", "comments AS after"
    ).union(changes.selectExpr(*keys, "0", "comments"))
    return combined.groupBy(*keys).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )


def compute_shared_post_deltas(
    member_diff: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return edges whose shared post count changed, with the signed delta as ``weight``."""
    presence = member_diff.withColumns(
        {name: (F.col(name) > 0).cast("int") for name in ("before", "after")}
    )
    return _compute_product_deltas(presence, by)


def compute_same_slot_deltas(member_diff: DataFrame) -> DataFrame:
    """Compute weight deltas per ``slot``: two for each new pair of comments by two users on the same post."""
    return _compute_product_deltas(member_diff, ["slot"]).withColumn(
        "weight", F.col("weight") * 2
    )


def compute_history_deltas(
    incoming: DataFrame,
    members: DataFrame,
    extra_deltas: DataFrame | None = None,
    per_post: bool = False,
) -> DataFrame:
    """Compute weight deltas by pairing each incoming comment with every comment on its author's earlier posts.

    ``incoming`` and ``members`` both have a ``comments`` count, and ``members`` must cover all of those
    posts. Self-pairs are included. ``extra_deltas`` are added in the same shuffle.
    With ``per_post``, a pair gets one row per shared post. This avoids shuffling the pairs and suits
    a table that sums its rows anyway.
    """
    per_user = checkpoint(
        incoming.groupBy("user_name").agg(F.sum("comments").alias("count"))
    )
    with_counts = lookup_join(
        members, broadcast_if_small(per_user), "user_name", "left"
    )
    with_walks = checkpoint(
        with_counts.selectExpr(
            "url", "user_name", "comments", "zeroifnull(count) * comments AS walks"
        )
    )
    self_loops = with_walks.filter("walks != 0").selectExpr(
        "user_name AS user1", "user_name AS user2", "walks * comments AS weight"
    )
    extra_deltas = (
        self_loops if extra_deltas is None else self_loops.unionByName(extra_deltas)
    )
    return (
        _compute_walks_per_post(with_walks).union(extra_deltas)
        if per_post
        else _sum_walk_deltas(with_walks, extra_deltas)
    )


def compute_cross_layer_deltas(
    incoming: DataFrame, history: DataFrame, recent: DataFrame
) -> DataFrame:
    """Like ``compute_history_deltas``, but treat live comments as history from the slot after their own.

    ``history`` members precede all incoming comments. ``recent`` members have a ``slot`` and precede only some.
    Handling them separately lets most pairs be generated once instead of once per slot.
    """
    recent_since = recent.withColumnRenamed("slot", "since")
    per_slot = incoming.groupBy("user_name", "slot").agg(
        F.sum("comments").alias("count")
    )
    per_slot = broadcast_if_small(checkpoint(per_slot))

    def count_walks(members: DataFrame) -> DataFrame:
        prior_members = lookup_join(members, per_slot, "user_name").filter(
            "since IS NULL OR since < slot"
        )
        return prior_members.selectExpr(
            "url", "user_name", "slot", "count * comments AS comments"
        )

    combined = history.unionByName(recent_since, allowMissingColumns=True)
    walks = checkpoint(
        sum_per_key(
            count_walks(build_key_filter(recent, "url")(combined)),
            ["url", "user_name", "slot"],
        )
    )
    recent_by_slot = checkpoint(
        lookup_join(recent_since, walks.select("url", "slot").distinct(), "url")
        .filter("since < slot")
        .groupBy("url", "user_name", "slot")
        .agg(F.sum("comments").alias("comments"))
    )
    all_walks = count_walks(combined).selectExpr(
        "url", "user_name", "0L AS comments", "comments AS walks"
    )
    with_walks = sum_per_key(
        all_walks.unionByName(history.withColumn("walks", F.lit(0))),
        ["url", "user_name"],
    )
    return _sum_walk_deltas(
        checkpoint(with_walks), _compute_walk_deltas(walks, recent_by_slot, ["slot"])
    )


def compare_first_seen_slots(
    history: DataFrame, live: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return each member's first-seen slot on a post, before and after ``incoming``; null if not yet seen."""
    combined = (
        history.select(
            "url",
            "user_name",
            F.lit(_HISTORY_SLOT).alias("before"),
            F.lit(_HISTORY_SLOT).alias("after"),
        )
        .union(live.select("url", "user_name", "slot", "slot"))
        .union(incoming.select("url", "user_name", F.lit(None), "slot"))
    )
    return combined.groupBy("url", "user_name").agg(
        F.min("before").alias("before"), F.min("after").alias("after")
    )


def compute_deltas_by_source(member_diff: DataFrame) -> DataFrame:
    """Count newly shared posts per slot and pair, split by when the earlier user was first seen.

    ``member_diff`` comes from ``compare_first_seen_slots``. If late-arriving data moves a user's first-seen
    slot earlier, the previously logged entries are retracted.
    """

    def build_entry(state: str, sign: int) -> Column:
        slots = F.col(f"a.{state}"), F.col(f"b.{state}")
        both_present = slots[0].isNotNull() & slots[1].isNotNull()
        amount = F.when(both_present, sign).alias("amount")
        return F.struct(
            F.greatest(*slots).alias("slot"),
            F.least(*slots).alias("other_slot"),
            amount,
        )

    def sum_if(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("amount")).otherwise(0))

    entries = _get_changed_pairs(member_diff).select(
        *ordered_pair("a.user_name", "b.user_name"),
        F.inline(F.array(build_entry("after", 1), build_entry("before", -1))),
    )
    return (
        entries.dropna(subset="amount")
        .groupBy("slot", "user1", "user2")
        .agg(
            sum_if("other_slot = slot").alias("in_batch"),
            sum_if(f"other_slot = {_HISTORY_SLOT}").alias("with_history"),
            sum_if(f"other_slot > {_HISTORY_SLOT} AND other_slot < slot").alias(
                "with_earlier"
            ),
            F.sum("amount").alias("weight"),
        )
    )


def _get_changed_pairs(member_diff: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each changed pair once per post, with a changed member on side ``a``."""
    flagged = member_diff.withColumn(
        "changed", ~F.col("before").eqNullSafe(F.col("after"))
    )
    pairs = tiled_join(flagged.filter("changed"), flagged, [*by, "url"])
    return pairs.filter("a.user_name < b.user_name OR NOT b.changed")


def _compute_product_deltas(member_diff: DataFrame, by: Sequence[str]) -> DataFrame:
    delta = F.expr("a.after * b.after - a.before * b.before")
    pairs = _get_changed_pairs(member_diff, by).groupBy(
        *by, *ordered_pair("a.user_name", "b.user_name")
    )
    return pairs.agg(F.sum(delta).alias("weight")).filter(F.col("weight") != 0)


def _compute_walk_deltas(
    walks: DataFrame, members: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    weight = (F.col("a.comments") * F.col("b.comments")).alias("weight")
    pairs = tiled_join(walks, members, [*by, "url"]).filter(
        "a.user_name != b.user_name"
    )
    return pairs.select(*ordered_pair("a.user_name", "b.user_name"), weight)


def _compute_walks_per_post(members: DataFrame) -> DataFrame:
    """For each pair and shared post, sum each user's ``walks`` times the other's ``comments``."""
    per_post = members.groupBy(F.xxhash64("url")).agg(
        F.expr("count(*) * count_if(walks != 0) AS matches")
    )
    num_matches = per_post.agg(F.zeroifnull(F.sum("matches"))).first()[0]
    pairs = tiled_join(members.filter("walks != 0"), members, "url", num_matches)
    unique_pairs = pairs.filter(
        "a.user_name < b.user_name OR a.user_name > b.user_name AND b.walks = 0"
    )
    weight = F.expr("a.walks * b.comments + a.comments * b.walks AS weight")
    return unique_pairs.select(*ordered_pair("a.user_name", "b.user_name"), weight)


def _sum_walk_deltas(members: DataFrame, extra_deltas: DataFrame) -> DataFrame:
    """Sum each user's ``walks`` times the other's ``comments`` over a pair's shared posts, plus ``extra_deltas``.

    Pairs from ordinary posts are shuffled as stripes, with both directions pre-aggregated.
    """
    hot_keys, num_pairs = measure_workload(members, members.filter("walks != 0"))
    members = members.withColumn("key_hash", F.xxhash64("url"))
    if hot_keys:
        skewed = hot_keys.mark(members).filter("bands > 1").drop("key_hash", "bands")
        walks = skewed.filter("walks != 0").selectExpr(
            "url", "user_name", "walks AS comments"
        )
        members = hot_keys.mark(members).filter("bands = 1")
        extra_deltas = extra_deltas.union(_compute_walk_deltas(walks, skewed))

    neighbors_sql = "filter(if(walks != 0, everybody, walkers), other -> other.user_name > user_name)"
    delta_sql = "named_struct('user_name', other.user_name, 'weight', walks * other.comments + comments * other.walks)"
    stripes = (
        members.groupBy("key_hash", "url")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("user_name", "comments", "walks"))
            ).alias("everybody")
        )
        .withColumn("walkers", F.expr("filter(everybody, member -> member.walks != 0)"))
        .select(F.inline("everybody"), "everybody", "walkers")
        .select(
            "user_name",
            optimizer_barrier(
                F.expr(f"transform({neighbors_sql}, other -> {delta_sql})")
            ).alias("others"),
        )
        .filter("size(others) > 0")
    )
    extra_deltas = checkpoint(sum_per_key(extra_deltas, _PAIR_KEY))
    extra_stripes = extra_deltas.selectExpr(
        "user1", "array(named_struct('user_name', user2, 'weight', weight))"
    )
    partitioned = partition_stripes_by_user(
        stripes.union(extra_stripes), hot_keys, num_pairs + extra_deltas.count()
    )
    deltas = partitioned.select(
        F.col("user_name").alias("user1"),
        "salt",
        F.inline("others").alias("user2", "weight"),
    )
    return sum_per_key(deltas, ["user1", "salt", "user2"]).drop("salt")
