"""Queries for the co-comment graph, users' top neighbors and two-hop ego graphs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from threadkin.concurrency import run_concurrently
from threadkin.operators import graph, neighbors
from threadkin.operators.activity import filter_lookback_month, aggregate_thread_members
from threadkin.operators.ego import build_ego_links, build_ego_nodes
from threadkin.plans.batch_layer import ADJACENCY_COLUMNS, GRAPH, MEMBERS
from threadkin.queries.definitions import edges_sql, with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Table
from threadkin.streaming import edges as live_edges

_CACHED_NEIGHBORS = Table(
    "cached_neighbors",
    f"{ADJACENCY_COLUMNS}, cache_value string, edge_key string, pair_key string",
    ("user_name",),
)
_THINNED_GRAPH = Table(
    "thinned_graph",
    "user_name string, weight bigint, neighbor string, displaced bigint",
    ("user_name", "weight desc"),
)


def user_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full archive's graph as a symmetric adjacency table, highest weight first, and return its edges."""
    site = SiteDataset(spark, data_dir)
    return graph.adjacency_to_edges(
        site.saved(GRAPH, graph.adjacency_of(site.members), clustered=True)
    )


USER_GRAPH_SQL = with_common_ctes("FROM edges")


def lookback_user_graph(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2015, 12, 16, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the graph from comments created in the one-month lookback window ending at ``as_of``."""
    site = SiteDataset(spark, data_dir)
    return graph.co_comment_edges(
        materialize(
            aggregate_thread_members(
                filter_lookback_month(site.authored, as_of), site.submissions
            )
        )
    )


LOOKBACK_USER_GRAPH_SQL = with_common_ctes(
    f"FROM {edges_sql('history WHERE time > 1447632000 AND time <= 1450224000')}"
)


def small_post_user_graph(
    spark: SparkSession, data_dir: str, max_users: int = 30
) -> DataFrame:
    """Build the graph, excluding posts with more than ``max_users`` commenters."""
    return graph.co_comment_edges(
        graph.drop_large_groups(SiteDataset(spark, data_dir).members, "url", max_users)
    )


SMALL_POST_USER_GRAPH_SQL = with_common_ctes(
    f"FROM {edges_sql('members QUALIFY count(*) OVER (PARTITION BY url) <= 30')}"
)


def merge_graph_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch and live graphs separately, and sum their edge weights on read."""
    live_layer = SiteDataset(spark, data_dir).both_layers([MEMBERS, GRAPH], "distinct")
    return graph.merge_layers(
        graph.adjacency_to_edges(live_layer.batch.read(GRAPH)),
        live_layer.read(live_edges.GRAPH),
    )


MERGE_GRAPH_LAYERS_SQL = with_common_ctes("""
    SELECT user1, user2, coalesce(e.weight, 0) AS batch_weight, m.weight - batch_weight AS live_weight, m.weight
    FROM merged_edges m LEFT JOIN edges e USING (user1, user2)
""")


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top six neighbors by edge weight in the archive."""
    return neighbors.top_neighbors(SiteDataset(spark, data_dir).members)


TOP_NEIGHBORS_SQL = with_common_ctes("FROM closest")


def top_neighbors_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top six neighbors by edge weight across both layers, with their batch-only rank."""
    site = SiteDataset(spark, data_dir)
    merged_top, batch_top = run_concurrently(
        spark,
        [
            lambda: neighbors.top_neighbors(site.all_members),
            lambda: neighbors.top_neighbors(site.members),
        ],
    )
    batch_ranks = batch_top.selectExpr("user_name", "neighbor", "rank AS batch_rank")
    return merged_top.join(batch_ranks, ["user_name", "neighbor"], "left").select(
        *merged_top.columns, "batch_rank"
    )


TOP_NEIGHBORS_MERGED_SQL = with_common_ctes("""
    SELECT m.*, c.rank AS batch_rank FROM merged_closest m LEFT JOIN closest c USING (user_name, neighbor)
""")


def strongest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's highest-weight neighbor, along with the cache keys and value for that edge."""
    site = SiteDataset(spark, data_dir)
    return site.saved(
        _CACHED_NEIGHBORS,
        graph.with_cache_columns(neighbors.top_neighbors(site.members, k=1)),
    )


STRONGEST_NEIGHBOR_SQL = with_common_ctes("""
    SELECT user_name, neighbor, weight, weight || ' ' || neighbor AS cache_value,
           user_name || ' ' || neighbor AS edge_key,
           least(user_name, neighbor) || ' ' || greatest(user_name, neighbor) AS pair_key
    FROM closest WHERE rank = 1
""")


def one_neighbor_per_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph deduplicated by user and weight, counting the neighbors dropped for each key."""
    site = SiteDataset(spark, data_dir)
    return site.saved(_THINNED_GRAPH, neighbors.greatest_per_weight(site.members))


ONE_NEIGHBOR_PER_WEIGHT_SQL = with_common_ctes("""
    SELECT user_name, weight, max(neighbor) AS neighbor, count(*) - 1 AS displaced
    FROM adjacency GROUP BY user_name, weight
""")


def jaccard_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top six neighbors by Jaccard similarity of the posts they commented on."""
    return neighbors.get_most_similar_neighbors(SiteDataset(spark, data_dir).members)


JACCARD_NEIGHBORS_SQL = with_common_ctes("""
    WITH sizes AS (SELECT author, count(*) AS posts FROM members GROUP BY author),
    scored AS (
        SELECT e.*, weight / (a.posts + b.posts - weight) AS jaccard
        FROM adjacency e JOIN sizes a ON a.author = user_name JOIN sizes b ON b.author = neighbor)
    SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY jaccard DESC, neighbor DESC) AS rank,
           neighbor, weight, jaccard
    FROM scored QUALIFY rank <= 6
""")


def suggest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest six new connections per user from the top neighbors of their top neighbors."""
    return neighbors.get_suggested_users(SiteDataset(spark, data_dir).members)


SUGGEST_USERS_SQL = with_common_ctes("""
    WITH reached AS (
        SELECT a.user_name, b.neighbor AS suggested, count(*) AS paths,
               CAST(sum(least(a.weight, b.weight)) AS BIGINT) AS score
        FROM closest a JOIN closest b ON a.neighbor = b.user_name AND b.neighbor <> a.user_name
        ANTI JOIN adjacency e ON e.user_name = a.user_name AND e.neighbor = b.neighbor GROUP BY ALL)
    SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY score DESC, suggested DESC) AS rank,
           suggested, paths, score
    FROM reached QUALIFY rank <= 6
""")


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's post count, degree, total edge weight and maximum edge weight."""
    return neighbors.degrees(SiteDataset(spark, data_dir).members)


USER_DEGREES_SQL = with_common_ctes("""
    SELECT user_name, posts, count(neighbor) AS degree, CAST(coalesce(sum(weight), 0) AS BIGINT) AS strength,
           coalesce(max(weight), 0) AS max_weight
    FROM (SELECT author AS user_name, count(*) AS posts FROM members GROUP BY author)
    LEFT JOIN adjacency USING (user_name) GROUP BY user_name, posts
""")


def ego_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users within two hops of each focus user, indexed in breadth-first order."""
    site = SiteDataset(spark, data_dir)
    return build_ego_nodes(site.members, site.focus_users)


_EGO_NODES = """
    centers AS (SELECT DISTINCT user_name AS center FROM focus_users WHERE user_name <> ''),
    hop1 AS (
        SELECT center, neighbor AS user_name,
               row_number() OVER (PARTITION BY center ORDER BY weight DESC, neighbor DESC) AS node_idx
        FROM centers JOIN adjacency e ON e.user_name = center),
    hop2 AS (
        SELECT h.center, e.neighbor AS user_name, min(h.node_idx) AS parent, arg_min(weight, h.node_idx) AS weight
        FROM hop1 h JOIN adjacency e ON e.user_name = h.user_name AND e.neighbor <> h.center
        ANTI JOIN hop1 near ON near.center = h.center AND near.user_name = e.neighbor GROUP BY h.center, e.neighbor),
    nodes AS (
        SELECT center, center AS user_name, CAST(0 AS BIGINT) AS hop, 0 AS node_idx FROM centers
        UNION ALL SELECT center, user_name, 1, node_idx FROM hop1
        UNION ALL SELECT center, user_name, 2, (SELECT count(*) FROM hop1 WHERE hop1.center = hop2.center)
            + row_number() OVER (PARTITION BY center ORDER BY parent, weight DESC, user_name DESC) FROM hop2)
"""

EGO_GRAPH_NODES_SQL = with_common_ctes(f"WITH {_EGO_NODES} FROM nodes")


def ego_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each focus user's two-hop ego graph, with node indices as endpoints."""
    site = SiteDataset(spark, data_dir)
    return build_ego_links(site.members, site.focus_users)


EGO_GRAPH_LINKS_SQL = with_common_ctes(f"""
    WITH {_EGO_NODES}
    SELECT a.center, a.node_idx AS source, b.node_idx AS target, e.weight AS value
    FROM nodes a JOIN adjacency e ON e.user_name = a.user_name
    JOIN nodes b ON b.center = a.center AND b.user_name = e.neighbor
    WHERE a.node_idx < b.node_idx AND a.hop < 2
""")
