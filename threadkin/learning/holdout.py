"""Evaluate a recommender on posts held out from its training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.operators.graph import PAGE_SIZE
from threadkin.operators.ranking import (
    latest_per_key,
    join_first_entries,
    top_per_group,
)
from threadkin.operators.recommend import filter_unseen


def select_holdout_posts(
    history: DataFrame, members: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Return the post of the latest comment (by ID) for each user with at least ``min_posts`` posts."""
    active_users = (
        members.groupBy("user_name").count().filter(F.col("count") >= min_posts)
    )
    latest_comments = latest_per_key(history, ["user_name"], ["id", "retrieved_on"])
    return latest_comments.join(active_users, "user_name", "left_semi").select(
        "url", "user_name"
    )


def recommend_popular_posts(members: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the popularity baseline: each user's top ``k`` unseen posts by user count."""
    seen_counts = members.groupBy("user_name").agg(F.count("*").alias("seen"))
    order_by = ["count desc", "url"]
    candidates = join_first_entries(
        seen_counts, F.col("seen") + k, members.groupBy("url").count(), [], order_by
    )
    top_posts = top_per_group(
        filter_unseen(candidates, members), ["user_name"], order_by, k
    )
    return top_posts.select("user_name", "rank", "url")


def count_hits(recommendations: DataFrame, held_out: DataFrame) -> int:
    """Count the users whose recommendations include their held-out post."""
    return held_out.join(recommendations, ["url", "user_name"], "left_semi").count()
