"""The co-comment graph, where the edge between two users is weighted by the number of posts both commented on.

*Edges* store each pair once, as ``user1 < user2``. An *adjacency* stores it in both directions, as
``user_name`` and ``neighbor``. These functions enumerate every pair because the pairs are their output;
``neighbors`` avoids that cost for queries that need only a few neighbors per user.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.names import edge_key, pair_key, edge_cache_value
from threadkin.operators.activity import get_members_of_user_posts
from threadkin.operators.joins import build_key_filter, lookup_join, tiled_join
from threadkin.operators.ranking import first_per_key, top_per_group
from threadkin.operators.stripes import count_cooccurrences

# Number of neighbors, recommendations or list entries shown per page.
PAGE_SIZE = 6

WEIGHT_DESC_ORDER = ("weight desc", "neighbor desc")


def build_co_comment_pairs(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each pair of members once per post, with the smaller name on side ``a`` and the other on ``b``."""
    return tiled_join(members, members, [*by, "url"]).filter(
        F.col("a.user_name") < F.col("b.user_name")
    )


def co_comment_edges(
    members: DataFrame, by: Sequence[str] = (), traits: Sequence[str] = ()
) -> DataFrame:
    """Build the weighted edges, separately for each ``by`` group.

    ``traits`` are user attribute columns of ``members``. They are carried through as ``<trait>1`` and
    ``<trait>2``, which is far cheaper than joining them to the edges afterwards.
    """
    endpoint_cols = [
        F.col("a.user_name").alias("user1"),
        F.col("b.user_name").alias("user2"),
    ]
    for trait in traits:
        endpoint_cols += [
            F.col(f"a.{trait}").alias(f"{trait}1"),
            F.col(f"b.{trait}").alias(f"{trait}2"),
        ]
    return (
        build_co_comment_pairs(members, by)
        .groupBy(*by, *endpoint_cols)
        .agg(F.count("*").alias("weight"))
    )


def edges_to_adjacency(edges: DataFrame) -> DataFrame:
    """Convert edges to an adjacency in a single pass."""
    other_cols = [name for name in edges.columns if name not in ("user1", "user2")]
    return edges.selectExpr(
        "stack(2, user1, user2, user2, user1) AS (user_name, neighbor)", *other_cols
    )


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Convert an adjacency to edges."""
    forward = adjacency.filter(F.col("user_name") < F.col("neighbor"))
    return forward.withColumnsRenamed({"user_name": "user1", "neighbor": "user2"})


def adjacency_of(
    members: DataFrame,
    users: DataFrame | None = None,
    traits: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return all neighbors of ``users``, or of every user if omitted. The output is clustered by user.

    ``traits`` are carried through as ``<trait>`` and ``neighbor_<trait>``.
    """
    return count_cooccurrences(
        members,
        traits,
        by,
        None if users is None else build_key_filter(users, "user_name", *by),
    )


def get_neighbors(members: DataFrame, users: DataFrame) -> DataFrame:
    """Return all neighbors of a small set of users, without shuffling the members of unrelated posts."""
    return adjacency_of(
        get_members_of_user_posts(users, members.select("url", "user_name")), users
    )


def drop_large_groups(members: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Drop every post (``"url"``) or user (``"user_name"``) with more than ``max_rows`` member rows."""
    large_groups = (
        members.groupBy(column).count().filter(F.col("count") > max_rows).select(column)
    )
    return lookup_join(members, large_groups, column, "left_anti")


def merge_layers(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Merge two graphs with the same schema into ``batch_weight``, ``live_weight`` and their sum, ``weight``."""
    keys = [name for name in batch.columns if name != "weight"]
    combined = batch.selectExpr(*keys, "weight AS batch", "0 AS live").union(
        live.selectExpr(*keys, "0", "weight")
    )
    totals = combined.groupBy(*keys).agg(
        F.sum("batch").alias("batch_weight"), F.sum("live").alias("live_weight")
    )
    return totals.withColumn("weight", F.col("batch_weight") + F.col("live_weight"))


def get_top_neighbors(adjacency: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return each user's top ``k`` neighbors by weight with their ``rank``, breaking ties by name descending."""
    ranked = top_per_group(adjacency, ["user_name"], WEIGHT_DESC_ORDER, k)
    return ranked.select("user_name", "rank", "neighbor", "weight")


def get_strongest_neighbor(adjacency: DataFrame) -> DataFrame:
    """Return each user's highest-weight neighbor."""
    return first_per_key(adjacency, ["user_name"], WEIGHT_DESC_ORDER)


def deduplicate_by_weight(adjacency: DataFrame) -> DataFrame:
    """Keep the neighbor with the greatest name per user and weight, counting dropped rows in ``displaced``."""
    return adjacency.groupBy("user_name", "weight").agg(
        F.max("neighbor").alias("neighbor"), (F.count("*") - 1).alias("displaced")
    )


def with_cache_columns(adjacency: DataFrame) -> DataFrame:
    """Add the string keys and value used to store an edge in a key-value cache."""
    return adjacency.select(
        "*",
        edge_cache_value("weight", "neighbor").alias("cache_value"),
        edge_key("user_name", "neighbor").alias("edge_key"),
        pair_key("user_name", "neighbor").alias("pair_key"),
    )
