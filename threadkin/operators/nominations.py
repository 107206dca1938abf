"""Exact top-k neighbors for datasets with many large posts, using candidate generation and verification.

Order the large posts by ascending member count. Starting at the first post two users share, their overlap is at most
the smaller of their remaining post counts (Xiao et al., 2008). Each post yields candidates in order of that upper
bound, and exact weights are computed only for candidates that could displace a user's k-th neighbor. The search
goes deeper only where another member still could (the threshold algorithm of Fagin, Lotem and Naor, 2001).

With skewed activity, few users are active enough to survive pruning. If all users are in equally many large posts
and no pair shares most of them, the bounds prune nothing and the search evaluates every pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin import settings
from threadkin.operators.graph import adjacency_of
from threadkin.operators.joins import build_key_filter, lookup_join, tiled_join
from threadkin.operators.ranking import number_rows, top_per_group
from threadkin.storage.scratch import materialize

# Factor by which the search depth grows in each iteration.
_WIDENING = 3


def with_shared_posts(
    pairs: DataFrame, members: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the count of ``shared`` posts in ``members`` to materialized (``user_name``, ``neighbor``) pairs.

    Only the less active user's posts are looked up, so a pair that includes a bot costs no more than any other.
    """
    pair_key = [*by, "user_name", "neighbor"]
    post_counts = members.groupBy(*by, "user_name").count()
    with_counts = lookup_join(
        pairs.select(*pair_key),
        post_counts.toDF(*by, "user_name", "own"),
        ["user_name", *by],
    )
    with_counts = lookup_join(
        with_counts, post_counts.toDF(*by, "neighbor", "theirs"), ["neighbor", *by]
    )
    oriented_pairs = with_counts.selectExpr(
        *pair_key,
        "if(own < theirs, user_name, neighbor) AS light",
        "if(own < theirs, neighbor, user_name) AS heavy",
    )
    posts = members.select(*by, "url", "user_name")
    shared_counts = (
        oriented_pairs.join(posts.toDF(*by, "url", "light"), ["light", *by])
        .join(posts.toDF(*by, "url", "heavy"), ["heavy", "url", *by], "left_semi")
        .groupBy(*pair_key)
        .agg(F.count("*").alias("shared"))
    )
    return pairs.join(shared_counts, pair_key, "left").fillna({"shared": 0})


def get_top_neighbors_with_pruning(
    members: DataFrame, users: DataFrame | None, k: int, ties: str, by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` neighbors of ``users`` (all users if None), with ``rank`` and ``weight``."""
    user_key = ["user_name", *by]
    post_key = ["url", *by]
    pair_key = [*user_key, "neighbor"]
    large_posts = (
        members.groupBy(*post_key)
        .count()
        .filter(F.col("count") > settings.CROWD_SIZE.of(members.sparkSession))
    )
    large_posts = materialize(
        large_posts.withColumn("crowd_no", F.monotonically_increasing_id())
    )
    memberships = lookup_join(members, large_posts, post_key).selectExpr(
        *user_key, "crowd_no AS url", "count"
    )
    memberships = materialize(
        number_rows(
            memberships, user_key, ["count desc", "url"], "remaining", start=1
        ).drop("count")
    )
    search_key = [*post_key, "remaining"]
    wins_tie = "neighbor > last" if ties.endswith(" desc") else "neighbor < last"
    can_enter_top_k = f"last IS NULL OR bound > weight OR bound = weight AND {wins_tie}"

    def update_top_k(top_k: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add each new pair's count of shared large posts to its ``weight`` and merge it into the top k."""
        weighted = with_shared_posts(materialize(pairs), memberships, by).selectExpr(
            *pair_key, "weight + shared AS weight"
        )
        return materialize(
            top_per_group(
                top_k.select(*weighted.columns).union(weighted),
                user_key,
                ["weight desc", ties],
                k,
            )
        )

    def with_kth_neighbor(rows: DataFrame, top_k: DataFrame) -> DataFrame:
        return rows.join(
            top_k.filter(F.col("rank") == k).selectExpr(
                *user_key, "weight", "neighbor AS last"
            ),
            user_key,
            "left",
        )

    # A small-post neighbor that reappears as a candidate already missed the top k at full weight, so a partial weight is safe.
    small_post_pairs = adjacency_of(
        materialize(lookup_join(members, large_posts, post_key, "left_anti")),
        users,
        by=by,
    )
    top_k = update_top_k(small_post_pairs.limit(0), small_post_pairs)
    pending = materialize(
        with_kth_neighbor(
            (
                memberships
                if users is None
                else build_key_filter(users, *user_key)(memberships)
            ),
            top_k,
        )
    )
    previous_depth, depth = 0, k + 2
    while not pending.isEmpty():
        top_members = _get_top_members_by_bound(
            memberships, pending, post_key, ties, depth
        )
        candidates = tiled_join(
            pending, top_members.filter(F.col("rank") > previous_depth), search_key
        ).filter(can_enter_top_k)
        pairs = (
            candidates.filter("user_name != neighbor")
            .selectExpr(*pair_key, "0L AS weight")
            .distinct()
        )
        top_k = update_top_k(top_k, pairs.join(top_k, pair_key, "left_anti"))

        frontier = lookup_join(
            pending.select(*memberships.columns),
            top_members.filter(F.col("rank") == depth),
            search_key,
        )
        pending = materialize(
            with_kth_neighbor(frontier, top_k)
            .filter(can_enter_top_k)
            .select(*pending.columns)
        )
        previous_depth, depth = depth, depth * _WIDENING
    return top_k


def _get_top_members_by_bound(
    memberships: DataFrame,
    pending: DataFrame,
    post_key: list[str],
    ties: str,
    depth: int,
) -> DataFrame:
    """Return the top ``depth`` members by ``bound`` for each post and ``remaining`` value in ``pending``."""
    neighbors = memberships.selectExpr(
        *post_key, "user_name AS neighbor", "remaining AS their_remaining"
    )
    candidates = top_per_group(
        neighbors, [*post_key, "their_remaining"], [ties], depth
    ).drop("rank")
    with_bounds = lookup_join(
        candidates, pending.select(*post_key, "remaining").distinct(), post_key
    )
    with_bounds = with_bounds.withColumn(
        "bound", F.least("remaining", "their_remaining")
    )
    return materialize(
        top_per_group(
            with_bounds, [*post_key, "remaining"], ["bound desc", ties], depth
        )
    )
