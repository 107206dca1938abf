"""Random walks: PageRank over users, and random walk with restart for post recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.analytics.incidence import (
    IncidenceGraph,
    iterate_with_checkpoints,
    aggregate_messages,
)
from threadkin.operators.graph import PAGE_SIZE
from threadkin.operators.ranking import number_rows, top_per_group
from threadkin.storage.scratch import materialize

DAMPING = 0.85

# Maximum number of walks batched as columns of one row, so that they share joins and shuffles.
_WALKS_PER_ROW = 16


def pagerank(
    members: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every user who has a neighbor. The scores sum to 1.

    Each post sends its members the sum of their contributions, including the recipient's own. A synthetic
    post per user, with a negative return weight, cancels out these self-loops.
    """
    graph = IncidenceGraph(members)
    shared_links = graph.links.filter("users > 1")
    nodes = materialize(
        shared_links.groupBy("user_no").agg(
            F.sum(F.col("users") - 1).alias("strength"), F.count("*").alias("echoes")
        )
    )
    real_links = shared_links.join(nodes, "user_no").selectExpr(
        "user_no", "post_no", "strength", "1 AS back"
    )
    links = materialize(
        real_links.union(
            nodes.selectExpr("user_no", "-1 - user_no", "strength", "-echoes")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)

    def step(scores: DataFrame) -> DataFrame:
        post_scores = aggregate_messages(
            links, scores, "post_no", ["score"], "1 / strength"
        )
        user_scores = aggregate_messages(
            links, post_scores, "user_no", ["score"], "back"
        )
        return user_scores.withColumn(
            "score", (1 - damping) * uniform_score + damping * F.col("score")
        )

    scores = iterate_with_checkpoints(
        step, nodes.select("user_no", F.lit(uniform_score).alias("score")), iterations
    )
    return scores.join(graph.users, "user_no").select("user_name", "score")


def recommend_by_random_walk(
    members: DataFrame,
    users: DataFrame,
    iterations: int = 10,
    damping: float = DAMPING,
    k: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top ``k`` unseen posts for each of ``users``, ranked by a random walk restarting at that user."""
    graph = IncidenceGraph(members)
    seed_users = number_rows(
        graph.users.join(users, "user_name", "left_semi"), [], ["user_no"], "walk"
    )
    batch_size = min(max(seed_users.count(), 1), _WALKS_PER_ROW)
    walks = materialize(
        seed_users.selectExpr(
            "user_name",
            "user_no",
            f"walk DIV {batch_size} AS bundle",
            f"walk % {batch_size} AS lane",
        )
    )
    mass_cols = [f"mass{i}" for i in range(batch_size)]

    def assign_seed_mass(mass: float) -> DataFrame:
        masses = [
            F.when(F.col("lane") == i, mass).otherwise(0.0).alias(name)
            for i, name in enumerate(mass_cols)
        ]
        return walks.select("bundle", "user_no", *masses)

    def propagate_to_posts(user_mass: DataFrame) -> DataFrame:
        return aggregate_messages(
            graph.links, user_mass, "post_no", mass_cols, "1 / posts", ["bundle"]
        )

    def step(user_mass: DataFrame) -> DataFrame:
        propagated = aggregate_messages(
            graph.links,
            propagate_to_posts(user_mass),
            "user_no",
            mass_cols,
            f"{damping}D / users",
            ["bundle"],
        )
        return propagated.union(assign_seed_mass(1 - damping))

    post_mass = propagate_to_posts(
        iterate_with_checkpoints(step, assign_seed_mass(1.0), iterations - 1)
    )
    scores = post_mass.select(
        "bundle", "post_no", F.posexplode(F.array(*mass_cols)).alias("lane", "score")
    ).filter("score > 0")
    seen = graph.links.join(walks, "user_no", "left_semi")
    unseen = scores.join(walks, ["bundle", "lane"]).join(
        seen, ["user_no", "post_no"], "left_anti"
    )
    top_posts = top_per_group(unseen, ["user_no"], ["score desc", "post_no"], k)
    return top_posts.join(graph.posts, "post_no").select(
        "user_name", "rank", "url", "score"
    )
