"""Streaming step that alerts users when a top neighbor comments on a post they have not commented on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.operators.joins import build_key_filter
from threadkin.operators.neighbors import top_neighbors
from threadkin.operators.ranking import first_per_key, join_first_entries
from threadkin.storage.scratch import checkpoint, materialize, make_scratch_path
from threadkin.storage.store import Store, Table
from threadkin.streaming.job import HistoryReader, MicroBatch

VISITS = Table("visits", "url string, user_name string", ("url",))
ALERTS = Table(
    "alerts",
    "user_name string, other_user string, rank bigint, url string, title string, arrival_no bigint",
    ("other_user",),
)
FOLLOWERS = Table(
    "followers", "user_name string, neighbor string, rank bigint", ("neighbor",)
)

_FOLLOWER_KEY = ["user_name", "other_user"]
_SEEN_BEFORE_CONDITION = """
    seen.url = comment.url AND seen.user_name = comment.user_name
    AND (seen.known_since IS NULL OR seen.known_since < comment.arrival_no)
"""


def materialize_followers(members: DataFrame) -> DataFrame:
    """Materialize each user's top neighbors in a table keyed by neighbor for reverse lookups."""
    spark = members.sparkSession
    return Store(spark, make_scratch_path(spark, FOLLOWERS.name)).save(
        FOLLOWERS, materialize(top_neighbors(members))
    )


def alert_followers(
    history: HistoryReader, neighbors: DataFrame, batch: MicroBatch
) -> None:
    """Emit at most one alert per user and neighbor, for the first comment on a post new to the user.

    Joining all followers to all posts would be quadratic for skewed accounts such as bots. If a follower
    has seen n of the micro-batch's posts, only each neighbor's first n + 1 posts need to be checked.
    """
    visits = checkpoint(
        first_per_key(batch.activity, ["url", "user_name"], ["arrival_no"])
    )
    batch.append(VISITS, visits)

    # Each post's users and their first arrival number; null means before this micro-batch.
    seen_posts = checkpoint(
        visits.selectExpr("url", "user_name", "arrival_no AS known_since")
        .union(history(batch.on_posts).selectExpr("url", "user_name", "NULL"))
        .union(
            batch.read(VISITS, batch.on_posts).selectExpr("url", "user_name", "NULL")
        )
    )

    author_visits = visits.selectExpr(
        "user_name AS other_user", "url", "title", "arrival_no"
    )
    author_filter = build_key_filter(author_visits, "other_user")
    followers = author_filter(
        neighbors.selectExpr("user_name", "neighbor AS other_user", "rank")
    )
    unalerted_followers = followers.join(
        batch.read(ALERTS, author_filter), _FOLLOWER_KEY, "left_anti"
    )
    recipients = unalerted_followers.join(
        seen_posts.groupBy("user_name").count(), "user_name", "left"
    )
    candidates = join_first_entries(
        recipients,
        F.zeroifnull("count") + 1,
        author_visits,
        ["other_user"],
        ["arrival_no"],
    )

    unseen_posts = candidates.alias("comment").join(
        seen_posts.alias("seen"), F.expr(_SEEN_BEFORE_CONDITION), "left_anti"
    )
    batch.append(ALERTS, first_per_key(unseen_posts, _FOLLOWER_KEY, ["arrival_no"]))
