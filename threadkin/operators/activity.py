"""Transform comments into *activity* rows, which record which user commented on which post.

Posts are keyed by URL, so reposts of the same URL count as one post. *Members* are activity aggregated to
one row per post and user; they are the input to nearly all graph computations.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.names import DELETED_AUTHOR, is_user
from threadkin.functions.times import (
    checked_month,
    parse_epoch_seconds,
    trailing_month_bounds,
    month_from_path,
    to_slot_start,
)
from threadkin.operators.joins import (
    SkewAwarePartitioner,
    KeyFilter,
    build_key_filter,
    lookup_join,
)
from threadkin.operators.ranking import latest_per_key
from threadkin.storage.scratch import checkpoint

# A comment row, including its text columns, takes about as much memory as this many user pairs.
PAIRS_PER_COMMENT = 5

_ARCHIVED_DETAILS = (
    "retrieved_on",
    "subreddit",
    "subreddit_id",
    "body",
    "score",
    "ups",
    "controversiality",
)
_LIVE_DETAILS = ("subreddit", "subreddit_id", "body", "ups", "title")


def authored(comments_df: DataFrame) -> DataFrame:
    """Return archived comments that still have an author, with the source file's month and a numeric timestamp.

    ``created_utc`` is null if the archived value is not a valid timestamp.
    """
    return comments_df.filter(is_user("author")).select(
        "id",
        F.col("author").alias("user_name"),
        month_from_path("source_file").alias("year_month"),
        parse_epoch_seconds("created_utc").alias("created_utc"),
        "link_id",
        *_ARCHIVED_DETAILS,
    )


def build_comment_partitioner(comments_df: DataFrame, key: str) -> SkewAwarePartitioner:
    """Build a partitioner on ``key`` for stored comments that bounds task size despite hot threads or bots."""
    return SkewAwarePartitioner(
        comments_df, key, ("id", "user_name"), PAIRS_PER_COMMENT
    )


def join_posts(
    df: DataFrame,
    submissions_df: DataFrame,
    partitioner: SkewAwarePartitioner | None = None,
) -> DataFrame:
    """Replace ``link_id`` with the post's title and URL, dropping rows whose post is missing or has no URL.

    Submissions grow with the site, so there is no broadcast hint. AQE splits skewed partitions,
    but does not add tasks as the archive grows. A ``partitioner`` on ``link_id`` handles both.
    """
    posts_df = submissions_df.filter(F.col("url").isNotNull()).select(
        F.col("name").alias("link_id"), "title", "url"
    )
    return (
        partitioner.join(df, posts_df) if partitioner else df.join(posts_df, "link_id")
    ).drop("link_id")


def build_archived_activity(
    comments_df: DataFrame,
    submissions_df: DataFrame,
    partitioner: SkewAwarePartitioner | None = None,
) -> DataFrame:
    """Build one activity row per archived comment that has an author and a post. Duplicates are retained."""
    return join_posts(authored(comments_df), submissions_df, partitioner)


def build_live_activity(feed_df: DataFrame) -> DataFrame:
    """Build activity rows with an arrival time slot from feed comments, which already include post details."""
    return feed_df.filter(is_user("author") & F.col("url").isNotNull()).select(
        "arrival_no",
        to_slot_start("arrived_at").alias("slot"),
        "id",
        F.col("author").alias("user_name"),
        parse_epoch_seconds("created_utc").alias("created_utc"),
        "url",
        *[name for name in _LIVE_DETAILS if name in feed_df.columns],
    )


def aggregate_members(
    activity_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``comments`` per post and user within each ``group_cols`` group."""
    return activity_df.groupBy(*group_cols, "url", "user_name").agg(
        F.count("*").alias("comments")
    )


def aggregate_thread_members(
    comments_df: DataFrame,
    submissions_df: DataFrame,
    group_cols: Sequence[str] = (),
    partitioner: SkewAwarePartitioner | None = None,
) -> DataFrame:
    """Build members directly from ``authored`` comments, pre-aggregating to reduce join skew from hot threads."""
    counts_df = comments_df.groupBy(*group_cols, "link_id", "user_name").count()
    member_keys = [*group_cols, "url", "user_name"]
    joined_df = join_posts(counts_df, submissions_df, partitioner)
    if partitioner:
        joined_df = partitioner.regroup(joined_df, member_keys)
    return joined_df.groupBy(*member_keys).agg(F.sum("count").alias("comments"))


def with_post_sizes(members_df: DataFrame) -> DataFrame:
    """Add ``users``, the member count of each row's post."""
    return lookup_join(
        members_df, members_df.groupBy("url").agg(F.count("*").alias("users")), "url"
    )


def with_post_counts(members_df: DataFrame) -> DataFrame:
    """Add ``posts``, the number of posts each row's user commented on."""
    return lookup_join(
        members_df,
        members_df.groupBy("user_name").agg(F.count("*").alias("posts")),
        "user_name",
    )


def filter_to_shared_posts(members_df: DataFrame) -> DataFrame:
    """Keep members of posts with at least two ``users``. These are exactly the users with neighbors in the graph."""
    return with_post_sizes(members_df).filter(F.col("users") > 1)


def build_user_posts_filter(
    users_df: DataFrame, fetch_members: Callable[[KeyFilter], DataFrame]
) -> KeyFilter:
    """Build a filter that keeps the posts any user in ``users_df`` is a member of."""
    return build_key_filter(
        checkpoint(
            fetch_members(build_key_filter(users_df, "user_name"))
            .select("url")
            .distinct()
        ),
        "url",
    )


def get_members_of_user_posts(users_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the checkpointed members of these users' posts. For a small user set, other rows are only scanned."""
    return checkpoint(
        build_user_posts_filter(users_df, lambda key_filter: key_filter(members_df))(
            members_df
        )
    )


def filter_valid_timestamps(activity_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``created_utc``."""
    return activity_df.filter(F.col("created_utc").isNotNull())


def filter_since_month(df: DataFrame, month: str) -> DataFrame:
    """Keep rows whose ``year_month`` is ``month`` (``YYYY_MM``) or later."""
    return df.filter(F.col("year_month") >= checked_month(month))


def filter_source_files_since(comments_df: DataFrame, month: str) -> DataFrame:
    """Keep loaded comments from source files for ``month`` (``YYYY_MM``) or later.

    ``source_file`` must have the exact format ``YYYY/RC_YYYY-MM``. The predicate is pushed down to the scan.
    """
    year, month_of_year = checked_month(month).split("_")
    return comments_df.filter(
        F.col("source_file") >= f"{year}/RC_{year}-{month_of_year}"
    )


def filter_lookback_month(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows created in the calendar month ending at ``as_of``, regardless of their source file's month."""
    start, end = trailing_month_bounds(as_of)
    return df.filter((F.col("created_utc") > start) & (F.col("created_utc") <= end))


def get_forum_comments(comments_df: DataFrame, subreddit_id: str) -> DataFrame:
    """Return all of a subreddit's archived comments unchanged, selecting the columns shown on its forum page."""
    columns = ("subreddit_id", "created_utc", "body", "link_id", "name", "parent_id")
    return comments_df.filter(F.col("subreddit_id") == subreddit_id).select(*columns)


def get_latest_versions(comments_df: DataFrame) -> DataFrame:
    """Deduplicate comments by id, keeping the most recently crawled version."""
    return latest_per_key(comments_df, ["id"], ["retrieved_on"])


def get_deleted_ids(comments_df: DataFrame) -> DataFrame:
    """Return the ids of archived comments marked as deleted in their latest crawl."""
    crawls_df = comments_df.groupBy("id").agg(
        F.max("retrieved_on").alias("last_crawl"),
        F.max(F.when(F.col("author") == DELETED_AUTHOR, F.col("retrieved_on"))).alias(
            "last_deleted"
        ),
    )
    return crawls_df.filter(F.col("last_crawl") == F.col("last_deleted")).select("id")
