"""Low-dimensional user embeddings that place co-commenters close together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.analytics.incidence import (
    IncidenceGraph,
    iterate_with_checkpoints,
    aggregate_messages,
)
from threadkin.storage.store import Table

EMBEDDINGS = Table("user_embeddings", "user_name string, embedding array<double>")


def embed_users(
    members: DataFrame, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Compute a unit-norm embedding for every user who has a neighbor, using iterated random projection.

    Each iteration replaces a user's vector with the normalized weighted sum over their neighborhood
    (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).
    Large posts are down-weighted. The random initial vectors are hashes of user names, so runs are comparable.
    """
    graph = IncidenceGraph(members)
    links = graph.links.filter("users > 1")
    dim_cols = [f"x{i}" for i in range(dimensions)]
    norm = F.expr("sqrt(" + " + ".join(f"{name} * {name}" for name in dim_cols) + ")")

    def step(embeddings: DataFrame) -> DataFrame:
        propagated = aggregate_messages(
            links,
            aggregate_messages(
                links, embeddings, "post_no", dim_cols, "1 / sqrt(users)"
            ),
            "user_no",
            dim_cols,
        )
        return propagated.withColumn("length", norm).selectExpr(
            "user_no", *[f"{name} / length AS {name}" for name in dim_cols]
        )

    initial_embeddings = graph.users.selectExpr(
        "user_no",
        *[f"xxhash64(user_name, '{name}') / 1e19 AS {name}" for name in dim_cols],
    )
    embeddings = iterate_with_checkpoints(step, initial_embeddings, iterations)
    return embeddings.join(graph.users, "user_no").select(
        "user_name", F.array(*dim_cols).alias("embedding")
    )
