"""Bipartite graph of users and posts.

Passing messages from users to posts and back covers every co-comment edge without materializing it, so
the cost of an iteration scales with the number of memberships rather than the number of user pairs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.operators.joins import lookup_join
from threadkin.storage.scratch import materialize

# Number of iterations planned and run as a single query between checkpoints.
CHECKPOINT_INTERVAL = 5


class IncidenceGraph:
    """User-post memberships with numeric IDs. IDs are not consecutive, but preserve name and URL order.

    ``users`` has ``user_name``, ``user_no`` and the user's number of ``posts``. ``posts`` has ``url``,
    ``post_no`` and its number of ``users``. ``links`` has both IDs and both counts per membership.
    """

    def __init__(self, members: DataFrame):
        column_specs = [("user_name", "user_no", "posts"), ("url", "post_no", "users")]
        self.users, self.posts = run_concurrently(
            members.sparkSession,
            [partial(_assign_ordered_ids, members, *spec) for spec in column_specs],
        )
        links = (
            members.select("url", "user_name")
            .join(self.posts, "url")
            .join(self.users, "user_name")
        )
        self.links = materialize(links.select("user_no", "post_no", "posts", "users"))


def aggregate_messages(
    links: DataFrame,
    values: DataFrame,
    dst_col: str,
    value_cols: Sequence[str],
    weight_expr: str = "1",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Send ``value_cols`` along the links and sum them by ``group_cols`` and ``dst_col``.

    Each value is first multiplied by the SQL expression ``weight_expr``.
    """
    src_col = "user_no" if dst_col == "post_no" else "post_no"
    sums = [
        F.expr(f"sum({column} * ({weight_expr})) AS {column}") for column in value_cols
    ]
    return lookup_join(links, values, src_col).groupBy(*group_cols, dst_col).agg(*sums)


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically to truncate lineage.

    ``step`` should read its input only once.
    """
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = materialize(state)
    return state


def _assign_ordered_ids(
    members: DataFrame, name: str, number: str, size: str
) -> DataFrame:
    counts = members.groupBy(name).agg(F.count("*").alias(size))
    return materialize(
        counts.orderBy(name).withColumn(number, F.monotonically_increasing_id())
    )
