"""Reports on the archive and its graph, for validating a load and sizing a build."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadkin.functions.names import is_user
from threadkin.functions.times import (
    parse_epoch_seconds,
    month_from_path,
    month_from_epoch,
)
from threadkin.operators.activity import get_latest_versions, with_post_counts
from threadkin.operators.graph import PAGE_SIZE, co_comment_edges, drop_large_groups
from threadkin.operators.neighbors import top_neighbors
from threadkin.operators.ranking import with_running_totals, top_per_group
from threadkin.storage.scratch import materialize


def count_monthly_users(decoded: DataFrame) -> DataFrame:
    """Count exact distinct users and malformed lines (not a JSON object) per month of decoded archive lines."""
    per_author = decoded.groupBy("year_month", "author").agg(
        F.count_if(F.col("status") == "malformed").alias("bad")
    )
    return per_author.groupBy("year_month").agg(
        F.count_if(is_user("author")).alias("users"), F.sum("bad").alias("bad_lines")
    )


def summarize_archive_quality(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Report the loaded archive's size and the number of rows failing each data quality check, per month."""
    posts = submissions.filter(F.col("url").isNotNull()).selectExpr(
        "name AS link_id", "true AS has_post"
    )
    enriched = comments.join(posts, "link_id", "left").withColumns(
        {
            "year_month": month_from_path("source_file"),
            "time": parse_epoch_seconds("created_utc"),
        }
    )
    failure_conditions = {
        "no_author": ~is_user("author"),
        "bad_time": F.col("time").isNull(),
        "wrong_month": month_from_epoch("time") != F.col("year_month"),
        "no_post": F.col("has_post").isNull(),
    }
    return enriched.groupBy("year_month").agg(
        F.count("*").alias("comments"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct(F.when(is_user("author"), F.col("author"))).alias("users"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def compute_retention_cohorts(comments: DataFrame) -> DataFrame:
    """Compute monthly active users and retention per ``cohort``, the month in which a user first appeared."""
    user_months = comments.select("user_name", "year_month").distinct()
    cohorts = user_months.withColumn(
        "cohort", F.min("year_month").over(Window.partitionBy("user_name"))
    )
    active_counts = cohorts.groupBy("cohort", "year_month").agg(
        F.count("*").alias("users")
    )
    # All of a cohort's users are active in its first month, so its size is its largest monthly count.
    with_cohort_size = active_counts.withColumn(
        "cohort_users", F.max("users").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("users") / F.col("cohort_users")
    )


def get_top_posts_per_forum(activity: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the top ``k`` posts by distinct users per forum and month, deduplicating recrawled comments."""
    latest_comments = get_latest_versions(activity).filter(
        F.col("subreddit_id").isNotNull()
    )
    post_stats = latest_comments.groupBy("year_month", "subreddit_id", "url").agg(
        F.count_distinct("user_name").alias("users"),
        F.count("*").alias("comments"),
        F.sum(F.coalesce("score", F.lit(0))).alias("total_score"),
    )
    top_posts = top_per_group(
        post_stats,
        ["year_month", "subreddit_id"],
        ["users desc", "comments desc", "url"],
        k,
    )
    return top_posts.select(
        "year_month", "subreddit_id", "rank", "url", "users", "comments", "total_score"
    )


def rank_posts_by_pair_count(members: DataFrame) -> DataFrame:
    """Rank posts by the user ``pairs`` they add to the graph, with a running total, without generating the pairs."""
    post_stats = members.groupBy("url").agg(
        F.sum("comments").alias("comments"), F.count("*").alias("users")
    )
    pair_counts = post_stats.withColumn("pairs", F.expr("users * (users - 1) DIV 2"))
    return with_running_totals(
        pair_counts,
        [],
        ["pairs desc", "url"],
        rank=F.lit(1),
        cumulative_pairs=F.col("pairs"),
    )


def find_related_posts(
    members: DataFrame, max_posts_per_user: int, k: int = PAGE_SIZE
) -> DataFrame:
    """Return each post's top ``k`` related posts by ``shared_users``.

    Accounts with more than ``max_posts_per_user`` posts carry no similarity signal and are excluded.
    """
    transposed = materialize(
        _transpose_members(
            drop_large_groups(members, "user_name", max_posts_per_user), "url"
        )
    )
    related = top_neighbors(transposed, k=k, ties="neighbor")
    return related.selectExpr(
        "user_name AS url", "rank", "neighbor AS related_url", "weight AS shared_users"
    )


def compute_forum_overlap(comments: DataFrame) -> DataFrame:
    """Compute ``shared_users`` and Jaccard similarity for pairs of forums."""
    forum_members = _transpose_members(comments, "subreddit_id").dropna().distinct()
    overlaps = co_comment_edges(
        materialize(with_post_counts(forum_members)), traits=["posts"]
    )
    return overlaps.selectExpr(
        "user1 AS subreddit1",
        "user2 AS subreddit2",
        "weight AS shared_users",
        "weight / (posts1 + posts2 - weight) AS jaccard",
    )


def _transpose_members(rows: DataFrame, node_col: str) -> DataFrame:
    """Swap the user and post roles so that the graph operators connect ``node_col`` values by shared users."""
    return rows.select(
        F.col("user_name").alias("url"), F.col(node_col).alias("user_name")
    )
