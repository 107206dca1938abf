"""Exact neighbor queries computed directly from materialized members, without enumerating pairs on large posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.operators.activity import with_post_counts, with_post_sizes
from threadkin.operators.crowds import LargePostSplit, count_shared_large_posts
from threadkin.operators.graph import PAGE_SIZE, co_comment_edges, deduplicate_by_weight
from threadkin.operators.joins import lookup_join
from threadkin.operators.nominations import (
    get_top_neighbors_with_pruning,
    with_shared_posts,
)
from threadkin.operators.ranking import join_first_entries, top_per_group
from threadkin.storage.scratch import checkpoint, materialize


def top_neighbors(
    members: DataFrame,
    users: DataFrame | None = None,
    k: int = PAGE_SIZE,
    ties: str = "neighbor desc",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` neighbors by weight for ``users`` (all users if omitted), within each ``by`` group.

    Uses bitmask comparison if there are few large-post masks, and candidate pruning otherwise. Both are exact.
    """
    split = LargePostSplit(members, by=by)
    if split.has_few_masks:
        top_k = _get_top_neighbors_by_score(split, users, k, F.col("weight"), [ties])
    else:
        top_k = get_top_neighbors_with_pruning(members, users, k, ties, by)
    return top_k.select(*by, "user_name", "rank", "neighbor", "weight")


def get_most_similar_neighbors(members: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each user's top ``k`` neighbors by ``jaccard``: shared posts divided by the union of their posts.

    Unlike the raw weight, this does not favor bots and other highly active accounts.
    """
    split = LargePostSplit(materialize(with_post_counts(members)), ["posts"])
    jaccard = F.expr("weight / (posts + neighbor_posts - weight)")
    top_k = _get_top_neighbors_by_score(
        split, None, k, jaccard, ["neighbor_posts", "neighbor desc"]
    )
    return top_k.select(
        "user_name", "rank", "neighbor", "weight", F.col("score").alias("jaccard")
    )


def get_suggested_users(members: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each user's top ``k`` non-neighbors among the top neighbors of their top neighbors.

    A path's weight is the smaller of its two edge weights; ``score`` sums it over the ``paths`` to a candidate.
    """
    # Order-preserving integer IDs break ties the same way as names and are much cheaper to shuffle.
    user_ids = _index_distinct_values(members, "user_name", "user_no")
    post_ids = _index_distinct_values(members, "url", "post_no")
    encoded = (
        members.join(post_ids, "url")
        .join(user_ids, "user_name")
        .selectExpr("post_no AS url", "user_no AS user_name")
    )
    encoded = materialize(encoded)
    first_hop = materialize(
        top_neighbors(encoded.withColumn("url", F.col("url").cast("string")), k=k)
    )
    second_hop = first_hop.selectExpr(
        "user_name AS neighbor", "neighbor AS suggested", "weight AS onward_weight"
    )
    candidates = (
        first_hop.join(second_hop, "neighbor")
        .filter(F.col("suggested") != F.col("user_name"))
        .groupBy("user_name", "suggested")
        .agg(
            F.count("*").alias("paths"),
            F.sum(F.least("weight", "onward_weight")).alias("score"),
        )
    )
    with_overlap = with_shared_posts(
        materialize(candidates.withColumn("neighbor", F.col("suggested"))), encoded
    )
    non_neighbors = with_overlap.filter("shared = 0")
    ranked = top_per_group(
        non_neighbors, ["user_name"], ["score desc", "suggested desc"], k
    )
    for column in ("user_name", "suggested"):
        decoded = lookup_join(
            ranked.withColumnRenamed(column, "user_no"),
            user_ids.toDF(column, "user_no"),
            "user_no",
        )
        ranked = decoded.drop("user_no")
    return ranked.select("user_name", "rank", "suggested", "paths", "score")


def degrees(members: DataFrame) -> DataFrame:
    """Compute each user's ``posts``, neighbor count (``degree``), total weight (``strength``) and ``max_weight``."""
    split = LargePostSplit(members)
    neighbors = split.listed().selectExpr(
        "user_name", "int(crowd_weight = 0) AS degree", "weight"
    )
    if split.bits:
        per_mask = (
            split.mask_pairs()
            .groupBy("crowds")
            .agg(F.sum("others"), F.max("crowd_weight"))
        )
        neighbors = neighbors.union(
            lookup_join(split.crowd_goers, per_mask, "crowds").drop("crowds")
        )
    posts = with_post_sizes(members).selectExpr(
        "user_name", "1 AS posts", "users - 1 AS strength"
    )
    totals = [F.sum(name).alias(name) for name in ("posts", "degree", "strength")]
    per_user = posts.unionByName(neighbors, allowMissingColumns=True).groupBy(
        "user_name"
    )
    return per_user.agg(*totals, F.max("weight").alias("max_weight")).fillna(0)


def repeated_ties(members: DataFrame) -> DataFrame:
    """Return the pairs ``user1 < user2`` that share at least two posts."""
    split = LargePostSplit(members)
    edges = co_comment_edges(split.ordinary, traits=split.carried)
    if not split.bits:
        return edges.filter(F.col("weight") >= 2).select("user1", "user2")
    large_post_weight = count_shared_large_posts("crowds1", "crowds2")
    ordinary_pairs = edges.filter(
        (F.col("weight") + large_post_weight >= 2) & (large_post_weight < 2)
    )
    candidates = split.crowd_goers.filter(F.bit_count("crowds") >= 2)
    large_post_pairs = split.meetings(candidates, candidates).filter(
        "crowd_weight >= 2 AND a.user_name < b.user_name"
    )
    return ordinary_pairs.select("user1", "user2").union(
        large_post_pairs.select("a.user_name", "b.user_name")
    )


def greatest_per_weight(members: DataFrame) -> DataFrame:
    """Return the ``neighbor`` with the greatest name per user and weight, counting the rest in ``displaced``."""
    split = LargePostSplit(members)
    if not split.bits:
        return deduplicate_by_weight(split.listed())

    # Neighbors that also share an ordinary post have a higher total weight, so skip them at their large-post weight.
    ordinary_neighbors = materialize(split.listed())
    keys = ["user_name", "weight"]
    skipped = ordinary_neighbors.filter("crowd_weight > 0").selectExpr(
        "user_name", "crowd_weight AS weight", "neighbor"
    )
    per_mask = split.mask_pairs().groupBy(
        "crowds", F.col("crowd_weight").alias("weight")
    )
    remaining = (
        lookup_join(
            split.crowd_goers, per_mask.agg(F.sum("others").alias("others")), "crowds"
        )
        .join(skipped.groupBy(*keys).agg(F.count("*").alias("skipped")), keys, "left")
        .fillna({"skipped": 0})
        .filter("others > skipped")
    )
    overlaps = split.meetings(
        split.crowd_goers.select("crowds").distinct(), split.crowd_goers
    )
    candidates = overlaps.selectExpr(
        "a.crowds", "crowd_weight AS weight", "b.user_name AS neighbor"
    )
    large_post_only = (
        join_first_entries(
            remaining,
            F.col("skipped") + 2,
            candidates,
            ["crowds", "weight"],
            ["neighbor desc"],
        )
        .filter("neighbor != user_name")
        .join(skipped, [*keys, "neighbor"], "left_anti")
        .groupBy(*keys)
        .agg(F.max("neighbor"), F.expr("max(others - skipped - 1)"))
    )
    combined = (
        deduplicate_by_weight(ordinary_neighbors).union(large_post_only).groupBy(*keys)
    )
    return combined.agg(
        F.max("neighbor").alias("neighbor"),
        F.expr("sum(displaced + 1) - 1 AS displaced"),
    )


def _index_distinct_values(
    members: DataFrame, value_col: str, id_col: str
) -> DataFrame:
    """Assign order-preserving integer IDs to the distinct values of a column."""
    sorted_values = members.select(value_col).distinct().orderBy(value_col)
    return materialize(
        sorted_values.withColumn(id_col, F.monotonically_increasing_id())
    )


def _get_top_neighbors_by_score(
    split: LargePostSplit,
    users: DataFrame | None,
    k: int,
    score: Column,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Return the top ``k`` neighbors by ``score``, which must increase with the weight.

    ``tiebreakers`` must match how the score orders neighbors of equal weight, and end with the name ordering.
    """

    def get_top_k(adjacency: DataFrame) -> DataFrame:
        order = ["score desc", tiebreakers[-1]]
        return top_per_group(
            adjacency.withColumn("score", score), ["user_name", *split.by], order, k
        )

    ordinary_neighbors = split.listed(users).drop("crowd_weight")
    if not split.bits:
        return get_top_k(ordinary_neighbors)
    candidates = (
        get_top_k(ordinary_neighbors)
        .select(*ordinary_neighbors.columns)
        .unionByName(_get_top_large_post_neighbors(split, users, k, tiebreakers))
    )
    # If a neighbor appears in both sources, the ordinary-post row has the correct, higher weight.
    keys = [name for name in ordinary_neighbors.columns if name != "weight"]
    return get_top_k(candidates.groupBy(*keys).agg(F.max("weight").alias("weight")))


def _get_top_large_post_neighbors(
    split: LargePostSplit, users: DataFrame | None, k: int, order: Sequence[str]
) -> DataFrame:
    """Return each user's top ``k`` neighbors per shared large-post count, plus one to allow for a self-match."""
    mask_keys = ["crowds", *split.by]
    query_users = split.crowd_goers
    if users is not None:
        query_users = query_users.join(users, ["user_name", *split.by], "left_semi")
    renames = {"user_name": "neighbor"} | {
        trait: f"neighbor_{trait}" for trait in split.traits
    }
    representatives = checkpoint(
        top_per_group(
            split.crowd_goers.withColumnsRenamed(renames), mask_keys, order, k + 1
        )
    )
    overlaps = split.meetings(
        query_users.select(*mask_keys).distinct(), representatives
    )
    candidates = overlaps.select(
        "a.crowds", *split.by, *renames.values(), F.col("crowd_weight").alias("weight")
    )
    per_mask = top_per_group(candidates, [*mask_keys, "weight"], order, k + 1).drop(
        "rank"
    )
    return (
        lookup_join(query_users, per_mask, mask_keys)
        .filter("user_name != neighbor")
        .drop("crowds")
    )
