"""Graph cohesion metrics: triangle counts, clustering coefficients and core numbers.

Input ``edges`` are distinct, undirected pairs with ``user1 < user2``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadkin.analytics.incidence import CHECKPOINT_INTERVAL, iterate_with_checkpoints
from threadkin.operators.joins import lookup_join
from threadkin.storage.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each non-isolated user's degree (``ties``), ``triangles`` count and ``clustering`` coefficient.

    Edges are oriented toward their higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * edge count), even for hubs, and each triangle is found once, at its lowest-ranked node.
    """
    users, oriented_edges = _orient_by_degree(edges)
    out_neighbors = oriented_edges.groupBy("low").agg(
        F.collect_list("high").alias("above")
    )
    edge_neighbors = lookup_join(
        out_neighbors.withColumn("high", F.explode("above")),
        out_neighbors.toDF("high", "beyond"),
        "high",
    )
    triangles = edge_neighbors.select(
        "low", "high", F.explode(F.array_intersect("above", "beyond")).alias("top")
    )
    counts = (
        triangles.select(F.explode(F.array("low", "high", "top")).alias("node"))
        .groupBy("node")
        .count()
    )
    return users.join(counts, "node", "left").selectExpr(
        "user_name",
        "ties",
        "zeroifnull(count) AS triangles",
        "zeroifnull(try_divide(count, ties * (ties - 1) / 2)) AS clustering",
    )


def compute_core_numbers(edges: DataFrame, all_users: DataFrame) -> DataFrame:
    """Return each user's degree (``ties``) and ``core`` number, the largest k whose k-core contains them.

    Values start at the degree and are iteratively replaced by the h-index of the neighbors' values.
    They never increase and converge to the exact core numbers (Lü et al., 2016).
    """
    users, oriented_edges = _orient_by_degree(edges)
    adjacency = materialize(
        oriented_edges.selectExpr("stack(2, low, high, high, low) AS (node, listener)")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("listener").orderBy(F.desc("core"))
    )

    def update_cores(cores: DataFrame) -> DataFrame:
        neighbor_core_counts = (
            lookup_join(adjacency, cores, "node").groupBy("listener", "core").count()
        )
        bounds = neighbor_core_counts.select(
            F.col("listener").alias("node"),
            F.least("core", cumulative_count).alias("core"),
        )
        return bounds.groupBy("node").agg(F.max("core").alias("core"))

    cores, core_sums = users.selectExpr("node", "ties AS core"), []
    while len(core_sums) < 2 or core_sums[-1] != core_sums[-2]:
        cores = iterate_with_checkpoints(update_cores, cores, CHECKPOINT_INTERVAL)
        core_sums.append(cores.agg(F.sum("core")).first()[0])
    user_cores = users.join(cores, "node").select("user_name", "ties", "core")
    return (
        all_users.select("user_name")
        .distinct()
        .join(user_cores, "user_name", "left")
        .fillna(0)
    )


def _orient_by_degree(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return non-isolated users with ``node`` IDs in ascending degree order, and edges as ``low < high``."""
    edges = materialize(edges)
    degrees = (
        edges.select(F.explode(F.array("user1", "user2")).alias("user_name"))
        .groupBy("user_name")
        .agg(F.count("*").alias("ties"))
    )
    users = materialize(
        degrees.orderBy("ties", "user_name").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    for endpoint in (1, 2):
        edges = edges.join(
            users.selectExpr(f"user_name AS user{endpoint}", f"node AS node{endpoint}"),
            f"user{endpoint}",
        )
    return users, edges.selectExpr(
        "least(node1, node2) AS low", "greatest(node1, node2) AS high"
    )
