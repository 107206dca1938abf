"""Approximate aggregations using mergeable sketches, which shuffle far less data than exact ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.operators.joins import lookup_join
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Table

# HyperLogLog sizes, as log2 of the number of one-byte registers. The standard errors are about
# 0.8% for a forum's users and 3.3% for a user's reach, which has far more sketches to shuffle.
FORUM_SKETCH_BITS = 14
REACH_SKETCH_BITS = 10

PERMILLES = (500, 900, 990, 999)

USER_SKETCHES = Table(
    "user_sketches",
    "subreddit_id string, sketch binary, year_month string",
    by_month=True,
)


def build_user_sketches(comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct users for each month and forum."""
    forum_comments = comments.filter(F.col("subreddit_id").isNotNull())
    return forum_comments.groupBy("year_month", "subreddit_id").agg(
        _user_sketch_agg(FORUM_SKETCH_BITS)
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per month and forum, per month, per forum and overall."""
    levels = F.array(*map(F.lit, ("month_subreddit", "month", "subreddit", "all")))
    user_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    totals = sketches.cube("year_month", "subreddit_id").agg(
        levels[F.grouping_id().cast("int")].alias("level"), user_count
    )
    return totals.select("level", "year_month", "subreddit_id", "users").fillna("*")


def estimate_reach(members: DataFrame) -> DataFrame:
    """Estimate each user's one-hop (``reach1``) and two-hop (``reach2``) neighborhood size, including the user."""
    links = members.select("url", "user_name")

    def propagate(sketches: DataFrame, join_key: str, group_key: str) -> DataFrame:
        return (
            lookup_join(links, sketches, join_key)
            .groupBy(group_key)
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    one_hop = materialize(
        propagate(
            links.groupBy("url").agg(_user_sketch_agg(REACH_SKETCH_BITS)),
            "url",
            "user_name",
        )
    )
    two_hop = propagate(propagate(one_hop, "user_name", "url"), "url", "user_name")
    reach1, reach2 = (
        sketches.select("user_name", F.hll_sketch_estimate("sketch").alias(name))
        for sketches, name in ((one_hop, "reach1"), (two_hop, "reach2"))
    )
    return reach1.join(reach2, "user_name").withColumn(
        "reach2", F.greatest("reach1", "reach2")
    )


def activity_quantiles(
    monthly_members: DataFrame,
    permilles: Sequence[int] = PERMILLES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate monthly quantiles of post size and user activity. The rank error is at most n / ``accuracy``."""
    post_stats = monthly_members.groupBy("year_month", "url").agg(
        F.sum("comments").alias("comments"), F.count("*").alias("users")
    )
    user_stats = monthly_members.groupBy("year_month", "user_name").count()
    metrics = post_stats.selectExpr(
        "year_month",
        "stack(2, 'comments_per_post', comments, 'users_per_post', users) AS (metric, value)",
    ).union(user_stats.selectExpr("year_month", "'posts_per_user'", "count"))
    estimates = F.percentile_approx(
        "value", [permille / 1000 for permille in permilles], accuracy
    )
    by_permille = F.map_from_arrays(
        F.lit(list(permilles)).cast("array<bigint>"), estimates
    ).alias("by_permille")
    summaries = metrics.groupBy("year_month", "metric").agg(by_permille)
    return summaries.select(
        "year_month", "metric", F.explode("by_permille").alias("permille", "estimate")
    )


def _user_sketch_agg(bits: int) -> Column:
    # Hash first because sketches skip empty strings, and an empty user name must still be counted.
    return F.hll_sketch_agg(F.xxhash64("user_name"), bits).alias("sketch")
