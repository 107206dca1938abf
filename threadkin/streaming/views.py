"""Steps that maintain the streaming counterparts of the batch views. Upserts keep the last row to arrive per key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.names import is_user
from threadkin.functions.times import parse_epoch_seconds
from threadkin.operators.joins import KeyFilter, build_key_filter, lookup_join
from threadkin.operators.ranking import (
    first_per_key,
    latest_per_key,
    number_rows,
    sum_per_key,
)
from threadkin.operators.recommend import latest_titles
from threadkin.operators.views import with_created_ms
from threadkin.sources import schemas
from threadkin.sources.archive import get_rejected_records
from threadkin.storage.store import Table
from threadkin.streaming.job import MicroBatch

_RECORD_COLUMNS = "topic_partition bigint, topic_offset bigint, message_key string"
_VIEW_COLUMNS = """
    user_name string, created_ms bigint, url string, subreddit string, title string, body string,
    id string, arrival_no bigint
"""
_deduplicate_by_arrival = partial(latest_per_key, version=("arrival_no", "id"))

DECODED_RECORDS = Table("decoded", f"{_RECORD_COLUMNS}, {schemas.FEED_COMMENT_SCHEMA}")
QUARANTINE = Table(
    "quarantine",
    f"{_RECORD_COLUMNS}, arrived_at timestamp, reason string, payload string",
)
QUARANTINE_UNTIMED = Table("quarantine_untimed", schemas.FEED_COMMENT_SCHEMA)
DEDUPLICATED_COMMENTS = Table("first_deliveries", schemas.FEED_COMMENT_SCHEMA, ("id",))
ACTIVITY = Table(
    "activity",
    """
    arrival_no bigint, slot bigint, id string, user_name string, created_utc bigint, subreddit string,
    subreddit_id string, body string, ups bigint, title string, url string
    """,
    ("user_name",),
)
TITLES = Table(
    "titles", "url string, title string, arrival_no bigint", ("url",), latest_titles
)
USER_POSTS = Table(
    "user_posts",
    _VIEW_COLUMNS,
    ("user_name",),
    partial(_deduplicate_by_arrival, key=("user_name", "created_ms")),
)
POST_USERS = Table(
    "post_users",
    _VIEW_COLUMNS,
    ("url",),
    partial(_deduplicate_by_arrival, key=("url", "user_name")),
)
LISTS = Table(
    "lists",
    "arrival_no bigint, user_name string, url string, user_position bigint, post_position bigint",
)
USER_LIST_LENGTHS = Table(
    "user_list_lengths",
    "user_name string, length bigint",
    ("user_name",),
    partial(sum_per_key, key=["user_name"]),
)
POST_LIST_LENGTHS = Table(
    "post_list_lengths",
    "url string, length bigint",
    ("url",),
    partial(sum_per_key, key=["url"]),
)


def log_decoded(batch: MicroBatch) -> None:
    """Append the valid decoded messages with their topic partition and offset."""
    batch.append(DECODED_RECORDS, batch.comments)


def quarantine_rejected(batch: MicroBatch) -> None:
    """Quarantine rejected topic records with their payload and rejection reason. An already decoded feed has none."""
    if "status" in batch.rows.columns:
        batch.append(QUARANTINE, get_rejected_records(batch.rows))


def log_activity(batch: MicroBatch) -> None:
    """Append every comment that has an author and a post."""
    batch.append(ACTIVITY, batch.activity)


def upsert_titles(batch: MicroBatch) -> None:
    """Upsert the latest title for each post, by arrival order."""
    batch.append(TITLES, latest_titles(batch.activity))


def upsert_user_posts(batch: MicroBatch) -> None:
    """Upsert one row per user and timestamp. Comments without a valid timestamp go to ``QUARANTINE_UNTIMED``."""
    _upsert_timestamped_comments(batch, USER_POSTS)


def upsert_post_users(batch: MicroBatch) -> None:
    """Upsert one row per post and user. Comments without a valid timestamp go to ``QUARANTINE_UNTIMED``."""
    _upsert_timestamped_comments(batch, POST_USERS)


def extend_lists(batch: MicroBatch) -> None:
    """Assign each comment the next position in its user's list of posts and in its post's list of users."""

    def assign_positions(
        df: DataFrame, lengths_table: Table, key_filter: KeyFilter, position_col: str
    ) -> DataFrame:
        (key_col,) = lengths_table.order
        batch.append(
            lengths_table,
            batch.activity.groupBy(key_col).agg(F.count("*").alias("length")),
        )
        numbered_df = number_rows(df, [key_col], ["arrival_no"], position_col)
        joined_df = lookup_join(
            numbered_df, batch.read(lengths_table, key_filter), key_col, "left"
        )
        return joined_df.withColumn(
            position_col, F.col(position_col) + F.zeroifnull("length")
        ).drop("length")

    entries_df = batch.activity.select("arrival_no", "user_name", "url")
    user_positions_df = assign_positions(
        entries_df, USER_LIST_LENGTHS, batch.on_users, "user_position"
    )
    batch.append(
        LISTS,
        assign_positions(
            user_positions_df, POST_LIST_LENGTHS, batch.on_posts, "post_position"
        ),
    )


def log_first_deliveries(batch: MicroBatch) -> None:
    """Append the earliest row for each new id. The table itself is the deduplication state, so ids never expire."""
    earliest_df = first_per_key(batch.comments, ["id"], ["arrival_no"])
    existing_df = batch.read(
        DEDUPLICATED_COMMENTS, build_key_filter(batch.comments, "id")
    )
    batch.append(
        DEDUPLICATED_COMMENTS, earliest_df.join(existing_df, "id", "left_anti")
    )


def _upsert_timestamped_comments(batch: MicroBatch, view: Table) -> None:
    batch.append(view, view.fold(with_created_ms(batch.activity)))
    has_author_and_post = is_user("author") & F.col("url").isNotNull()
    batch.append(
        QUARANTINE_UNTIMED,
        batch.comments.filter(
            has_author_and_post & parse_epoch_seconds("created_utc").isNull()
        ),
    )
