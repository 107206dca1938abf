"""Non-hierarchical community detection using label propagation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadkin.analytics.incidence import iterate_with_checkpoints
from threadkin.operators.joins import lookup_join
from threadkin.operators.neighbors import top_neighbors
from threadkin.operators.ranking import first_per_key
from threadkin.storage.scratch import materialize


def propagate_labels(members: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign each user a ``community`` by synchronous label propagation over their top neighbors.

    Each top neighbor votes for its own label with its edge weight. A self-loop with the user's maximum
    edge weight damps oscillation. Ties are broken by the smallest label.
    """
    users = materialize(members.select("user_name").distinct())
    edges = (
        top_neighbors(members)
        .drop("rank")
        .union(users.selectExpr("user_name", "user_name", "0"))
    )
    self_loop_weight = F.max("weight").over(Window.partitionBy("user_name"))
    weighted_edges = materialize(
        edges.withColumn("weight", F.coalesce(F.nullifzero("weight"), self_loop_weight))
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        # Each user has only a few votes, so one shuffle by user serves both aggregation and label selection.
        votes = lookup_join(
            weighted_edges, labels.toDF("neighbor", "community"), "neighbor"
        ).repartition("user_name")
        vote_totals = votes.groupBy("user_name", "community").agg(
            F.sum("weight").alias("votes")
        )
        return first_per_key(
            vote_totals, ["user_name"], ["votes desc", "community"]
        ).drop("votes")

    labels = iterate_with_checkpoints(
        update_labels,
        users.selectExpr("user_name", "user_name AS community"),
        iterations,
    )
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return lookup_join(labels, sizes, "community").select(
        "user_name", "community", "community_size"
    )
