"""Two-hop ego graphs for selected users, with nodes indexed breadth-first as the front end renders them.

The traversal visits a center's neighbors by descending weight, and then the neighbors of each of
those. Each *step* goes from the node with index ``source`` to ``user_name``. The centers are the
``user_name`` values of a DataFrame; an empty name produces no nodes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadkin.functions.columns import sort_keys
from threadkin.functions.json_text import compact_json
from threadkin.operators.graph import get_neighbors
from threadkin.operators.joins import lookup_join, tiled_join
from threadkin.operators.ranking import first_per_key, number_rows
from threadkin.storage.scratch import materialize

_NODE_KEY = ["center", "user_name"]
_TRAVERSAL_ORDER = ["source", "weight desc", "user_name desc"]


def build_ego_nodes(members: DataFrame, users: DataFrame) -> DataFrame:
    """Return all users within two hops of each center, with their ``hop`` and ``node_idx``.

    The second hop avoids generating user pairs. A post is first reached through its lowest-indexed member,
    and a user through the lowest such member on any of their posts, once for each post the two share.
    """
    roots = _get_root_steps(users)
    inner_nodes = materialize(
        _number_nodes(roots.union(_get_first_hop_steps(get_neighbors(members, roots))))
    )
    post_sources = (
        lookup_join(members, inner_nodes, "user_name")
        .groupBy("center", "url")
        .agg(F.min("node_idx").alias("source"))
    )
    steps = (
        tiled_join(materialize(post_sources), members, "url")
        .groupBy("center", "source", "user_name")
        .count()
    )
    return _number_nodes(roots.union(steps))


def build_ego_links(members: DataFrame, users: DataFrame) -> DataFrame:
    """Return edges with an endpoint within one hop of each center, directed from lower to higher ``node_idx``."""
    nodes = materialize(build_ego_nodes(members, users))
    inner_nodes = nodes.filter("hop < 2")
    steps = _get_next_hop_steps(
        tiled_join(
            inner_nodes, materialize(get_neighbors(members, inner_nodes)), "user_name"
        )
    )
    links = steps.join(nodes, _NODE_KEY).filter("source < node_idx")
    return links.selectExpr("center", "source", "node_idx AS target", "weight AS value")


def build_ego_documents(adjacency: DataFrame, users: DataFrame) -> DataFrame:
    """Build one ``{"nodes": [...], "links": [...]}`` JSON document per center, with node and link counts.

    Each document is a single value, so ``adjacency`` should already be pruned. It need not be
    symmetric; a pair becomes a link in the direction in which it is first traversed.
    """
    roots = _get_root_steps(users)
    inner_nodes = _number_nodes(
        roots.union(
            _get_first_hop_steps(adjacency.join(roots, "user_name", "left_semi"))
        ),
        small=True,
    )
    steps = materialize(
        _get_next_hop_steps(lookup_join(inner_nodes, adjacency, "user_name"))
    )
    nodes = _number_nodes(roots.union(steps), small=True)
    endpoints = {
        "low": F.least("source", "node_idx"),
        "high": F.greatest("source", "node_idx"),
    }
    links = first_per_key(
        steps.join(nodes, _NODE_KEY).withColumns(endpoints),
        ["center", *endpoints],
        ["source"],
    )

    node_sql = (
        "struct(node_idx, struct(user_name AS name, hop AS `group`) AS item) AS node"
    )
    link_sql = "struct(source, -weight, struct(source, node_idx AS target, weight AS value) AS item) AS link"
    return (
        nodes.selectExpr("center", node_sql)
        .unionByName(links.selectExpr("center", link_sql), allowMissingColumns=True)
        .unionByName(
            users.selectExpr("user_name AS center").dropna(), allowMissingColumns=True
        )
        .groupBy("center")
        .agg(
            *[
                F.sort_array(F.collect_list(name))["item"].alias(f"{name}s")
                for name in ("node", "link")
            ]
        )
        .select(
            "center",
            *[F.size(name).cast("bigint").alias(name) for name in ("nodes", "links")],
            compact_json(F.struct("nodes", "links")).alias("document"),
        )
    )


def _get_root_steps(users: DataFrame) -> DataFrame:
    """Return the initial step for each center, with a sentinel ``source`` of -1."""
    centers = users.select("user_name").filter(F.col("user_name") != "").distinct()
    return centers.selectExpr(
        "user_name AS center", "-1L AS source", "user_name", "0L AS weight"
    )


def _get_first_hop_steps(adjacency: DataFrame) -> DataFrame:
    return adjacency.selectExpr(
        "user_name AS center", "0L AS source", "neighbor AS user_name", "weight"
    )


def _get_next_hop_steps(nodes_with_neighbors: DataFrame) -> DataFrame:
    return nodes_with_neighbors.selectExpr(
        "center", "node_idx AS source", "neighbor AS user_name", "weight"
    )


def _number_nodes(steps: DataFrame, small: bool = False) -> DataFrame:
    """Index the users reached by ``steps`` in order of first visit. Set ``small`` if each graph fits in one task."""
    first_visits = first_per_key(steps, _NODE_KEY, ["source"])
    if small:
        row_number = F.row_number().over(
            Window.partitionBy("center").orderBy(*sort_keys(_TRAVERSAL_ORDER))
        )
        nodes = first_visits.withColumn("node_idx", row_number.cast("bigint") - 1)
    else:
        nodes = number_rows(first_visits, ["center"], _TRAVERSAL_ORDER, "node_idx")
    return nodes.selectExpr(*_NODE_KEY, "least(source + 1, 2) AS hop", "node_idx")
