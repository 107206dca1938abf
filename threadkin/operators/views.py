"""Lookup views over activity: posts by user, users by post, ordered lists and post details.

Rows without a valid timestamp are excluded. Each ``newest_*`` function defines its view's
upsert rule; it gives the same result on the full input as on the union of partial views.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.times import epoch_millis
from threadkin.operators.activity import filter_valid_timestamps
from threadkin.operators.ranking import latest_per_key, number_rows

_VERSION_KEY = ("id", "retrieved_on")


def with_created_ms(activity: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp and add it in epoch milliseconds as ``created_ms``."""
    return filter_valid_timestamps(activity).withColumn(
        "created_ms", epoch_millis("created_utc")
    )


def newest_per_user_and_time(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the posts-by-user view from the output of ``with_created_ms``."""
    return latest_per_key(rows, [*by, "user_name", "created_ms"], _VERSION_KEY)


def newest_per_post_and_user(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the users-by-post view from the output of ``with_created_ms``."""
    return latest_per_key(
        rows, [*by, "url", "user_name"], ["created_ms", *_VERSION_KEY]
    )


def newest_per_post(rows: DataFrame) -> DataFrame:
    """Return each post's latest row from ``with_created_ms``, which supplies its title and body."""
    return latest_per_key(rows, ["url"], ["created_ms", *_VERSION_KEY])


def build_list_entries(activity: DataFrame, key_col: str, item_col: str) -> DataFrame:
    """Return each key's items in chronological order, one row per ``position``, keeping duplicates.

    Lists are stored as rows rather than arrays because one post can hold a large share of all comments.
    Entries retain their sort key, so stored entries can be renumbered together with late-arriving comments.
    """
    order = ["created_utc", "id", item_col, "retrieved_on"]
    return number_rows(
        filter_valid_timestamps(activity).select(key_col, *order),
        [key_col],
        order,
        "position",
    )


def collect_to_arrays(
    entries: DataFrame, by: Sequence[str], item_col: str, output_col: str
) -> DataFrame:
    """Collect list entries into one ordered array per ``by`` group, for export."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", item_col)))
    return entries.groupBy(*by).agg(sorted_entries[item_col].alias(output_col))
