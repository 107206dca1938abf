"""User similarity and top neighbors, using candidate pruning to avoid scoring all co-commenter pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.analytics.incidence import IncidenceGraph
from threadkin.functions.names import ordered_pair
from threadkin.operators.graph import PAGE_SIZE, get_top_neighbors
from threadkin.operators.joins import tiled_join
from threadkin.operators.ranking import number_rows, top_per_group
from threadkin.storage.scratch import materialize


def find_similar_users(
    members: DataFrame, min_jaccard: float = 0.5, min_posts: int = 3
) -> DataFrame:
    """Return all user pairs with at least ``min_posts`` posts each and Jaccard similarity >= ``min_jaccard``.

    Uses prefix filtering: with each user's posts sorted rarest first, a qualifying pair must share a post
    in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    Popular posts sort last, which keeps them out of the join without losing any qualifying pair.
    """
    graph = IncidenceGraph(members)
    links = graph.links.filter(F.col("posts") >= min_posts)
    ranked = number_rows(links, ["user_no"], ["users", "post_no"], "place").selectExpr(
        "user_no", "post_no", "posts", "posts - place AS remaining"
    )

    def can_qualify(max_overlap: str, left_size: str, right_size: str) -> Column:
        return (
            F.expr(f"{max_overlap} / ({left_size} + {right_size} - {max_overlap})")
            >= min_jaccard
        )

    # The best possible match is an equal-sized set for the user with fewer posts, and a subset for the other.
    long_prefixes = materialize(
        ranked.filter(can_qualify("remaining", "posts", "remaining"))
    )
    short_prefixes = long_prefixes.filter(can_qualify("remaining", "posts", "posts"))
    candidates = (
        tiled_join(short_prefixes, long_prefixes, "post_no")
        .filter("a.posts < b.posts OR (a.posts = b.posts AND a.user_no < b.user_no)")
        .filter(can_qualify("least(a.remaining, b.remaining)", "a.posts", "b.posts"))
        .selectExpr(
            "a.user_no", "b.user_no AS other_no", "a.posts + b.posts AS both_posts"
        )
        .distinct()
    )
    scored = _count_shared_posts(candidates, links).withColumn(
        "jaccard", F.expr("shared / (both_posts - shared)")
    )
    matches = _join_user_names(scored.filter(F.col("jaccard") >= min_jaccard), graph)
    return matches.select(
        *ordered_pair("user_name", "neighbor"),
        F.col("shared").alias("shared_posts"),
        "jaccard",
    )


def approximate_top_neighbors(
    members: DataFrame, large_post_threshold: int = 30, k: int = PAGE_SIZE
) -> DataFrame:
    """Return each user's approximate top ``k`` neighbors with exact weights, at a cost linear in ``members``.

    Posts with more than ``large_post_threshold`` users contribute only their most active users as candidates.
    The weight at any rank can therefore fall below the exact result by at most the user's number of large posts.
    """
    graph = IncidenceGraph(members)
    small_post_links = graph.links.filter(F.col("users") <= large_post_threshold)
    large_post_links = graph.links.filter(F.col("users") > large_post_threshold)
    top_users = top_per_group(
        large_post_links, ["post_no"], ["posts desc", "user_no desc"], k + 1
    )
    candidates = small_post_links.selectExpr("post_no", "user_no", "1").union(
        top_users.selectExpr("post_no", "user_no", "0")
    )
    pair_counts = (
        graph.links.join(candidates.toDF("post_no", "other_no", "in_small"), "post_no")
        .filter("user_no != other_no")
        .groupBy("user_no", "other_no")
        .agg(F.count("*").alias("at_least"), F.sum("in_small").alias("in_small"))
    )
    top_pairs = top_per_group(
        pair_counts, ["user_no"], ["at_least desc", "other_no desc"], k
    ).drop("rank", "at_least")
    weighted = _count_shared_posts(top_pairs, large_post_links).withColumn(
        "weight", F.col("in_small") + F.col("shared")
    )
    return get_top_neighbors(_join_user_names(weighted, graph), k)


def _count_shared_posts(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``shared``, the number of posts in ``links`` that ``user_no`` and ``other_no`` have in common."""
    return (
        pairs.join(links.select("user_no", "post_no"), "user_no", "left")
        .join(
            links.selectExpr("user_no AS other_no", "post_no", "true AS found"),
            ["other_no", "post_no"],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg(F.count("found").alias("shared"))
    )


def _join_user_names(pairs: DataFrame, graph: IncidenceGraph) -> DataFrame:
    names = graph.users.select("user_no", "user_name")
    return pairs.join(names, "user_no").join(
        names.toDF("other_no", "neighbor"), "other_no"
    )
