"""Recommendations based on top neighbors, and JSON exports for the front end."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from threadkin.operators import recommend
from threadkin.operators.activity import (
    get_members_of_user_posts,
    filter_to_shared_posts,
)
from threadkin.operators.neighbors import top_neighbors
from threadkin.plans import front_end
from threadkin.plans.batch_layer import GRAPH, MEMBERS, POST_DETAILS, BatchLayer
from threadkin.queries.definitions import with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize
from threadkin.streaming.live_layer import LiveLayer
from threadkin.streaming.replay import FeedReplayer


def recommend_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch and live layers, then serve each page request one unseen post per top neighbor."""
    site = SiteDataset(spark, data_dir)
    layers = site.both_layers(front_end.SOURCE_TABLES, weighting=None)
    return front_end.serve_requests(layers, site.requests, site.output("answers")).read(
        front_end.RECOMMENDATIONS
    )


RECOMMEND_POSTS_SQL = with_common_ctes("""
    WITH picks AS (
        SELECT n.user_name, n.rank, n.neighbor AS other_user, o.url, o.title
        FROM merged_closest n JOIN offers o ON o.author = n.neighbor
        ANTI JOIN merged_members m ON m.url = o.url AND m.author = n.user_name
        QUALIFY row_number() OVER (PARTITION BY n.user_name, n.rank ORDER BY o.place) = 1)
    SELECT request_id, rank, user_name, other_user, url, title, false AS is_fallback
    FROM page_requests JOIN picks USING (user_name) WHERE user_name <> ''
    UNION ALL
    SELECT request_id, 0, r.user_name, NULL, NULL, NULL, true
    FROM page_requests r ANTI JOIN merged_closest n ON n.user_name = r.user_name AND n.user_name <> ''
""")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store recommendations for every user, using only the archive."""
    site = SiteDataset(spark, data_dir)
    return front_end.precompute_recommendations(
        site.history, site.members, site.output("recommendations")
    )


RECOMMEND_ALL_USERS_SQL = with_common_ctes("FROM batch_picks")


def first_posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's offers (candidate posts), taken from their first five comments in each layer."""
    site = SiteDataset(spark, data_dir)
    offers = recommend.build_layered_offers(
        site.history, site.live, recommend.latest_titles(site.live)
    )
    return recommend.deduplicate_offers(offers).select(
        "user_name", "url", "position", "layer", "title"
    )


FIRST_POSTS_PER_USER_SQL = with_common_ctes("""
    SELECT author AS user_name, url, row_number() OVER (PARTITION BY author ORDER BY place) AS position, layer, title
    FROM (FROM offers QUALIFY place = min(place) OVER (PARTITION BY author, url))
""")


def fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample six random archived comments for each cold-start request (no user name or no neighbors)."""
    site = SiteDataset(spark, data_dir)
    return recommend.sample_fallback(
        recommend.get_cold_start_requests(
            site.requests, filter_to_shared_posts(site.all_members)
        ),
        site.history,
    )


def recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested user's archive-based recommendations as a JSON list for the front end."""
    site = SiteDataset(spark, data_dir)
    return front_end.export_recommendations(
        site.history, site.members, site.requests, site.output("documents")
    )


RECOMMENDATION_DOCUMENTS_SQL = with_common_ctes("""
    SELECT user_name, count(rank) AS entries,
           CAST(to_json(coalesce(
               list({'otherUser': other_user, 'URL': url, 'title': title} ORDER BY rank) FILTER (rank IS NOT NULL), []
           )) AS VARCHAR) AS document
    FROM (SELECT DISTINCT user_name FROM closest SEMI JOIN page_requests USING (user_name) WHERE user_name <> '')
    LEFT JOIN batch_picks USING (user_name) GROUP BY user_name
""")


def ego_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested user's two-hop ego graph from the stored graph as JSON."""
    site = SiteDataset(spark, data_dir)
    return front_end.export_ego_graphs(
        site.batch_layer([MEMBERS, GRAPH]), site.requests, site.output("documents")
    )


EGO_GRAPH_JSON_SQL = with_common_ctes("""
    WITH lists AS (
        SELECT user_name, weight, max(neighbor) AS neighbor,
               row_number() OVER (PARTITION BY user_name ORDER BY weight DESC) AS place
        FROM adjacency GROUP BY user_name, weight),
    centers AS (SELECT DISTINCT user_name AS center FROM page_requests WHERE user_name IS NOT NULL),
    own AS (SELECT center, 0 AS turn, l.* FROM centers JOIN lists l ON l.user_name = center AND center <> ''),
    walk AS (FROM own UNION ALL SELECT center, own.place, l.* FROM own JOIN lists l ON l.user_name = own.neighbor),
    met AS (
        SELECT center, center AS name, 0 AS grp, [-1, 0] AS step FROM centers WHERE center <> ''
        UNION ALL SELECT center, neighbor, CASE WHEN turn = 0 THEN 1 ELSE 2 END, [turn, place] FROM walk),
    nodes AS (
        SELECT center, name, min(grp) AS grp, row_number() OVER (PARTITION BY center ORDER BY min(step)) - 1 AS idx
        FROM met GROUP BY center, name),
    links AS (
        SELECT w.center, turn, place, idx, weight
        FROM walk w JOIN nodes n ON n.center = w.center AND n.name = w.neighbor
        QUALIFY row_number() OVER (
            PARTITION BY w.center, least(user_name, neighbor), greatest(user_name, neighbor) ORDER BY turn, place) = 1),
    node_lists AS (SELECT center, list({'name': name, 'group': grp} ORDER BY idx) AS n FROM nodes GROUP BY center),
    link_lists AS (
        SELECT center, list({'source': turn, 'target': idx, 'value': weight} ORDER BY turn, place) AS l
        FROM links GROUP BY center)
    SELECT center, coalesce(len(n), 0) AS nodes, coalesce(len(l), 0) AS links,
           CAST(to_json({'nodes': coalesce(n, []), 'links': coalesce(l, [])}) AS VARCHAR) AS document
    FROM centers LEFT JOIN node_lists USING (center) LEFT JOIN link_lists USING (center)
""")


def recommend_recent_unseen(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2016, 1, 1, 0, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Return all unseen posts that each focus user's top neighbors commented on in the month ending at ``as_of``."""
    site = SiteDataset(spark, data_dir)
    members = get_members_of_user_posts(site.focus_users, site.all_members)
    neighbors = materialize(top_neighbors(members, site.focus_users))
    activity = site.history.unionByName(site.live, allowMissingColumns=True)
    return recommend.get_recent_unseen_posts(neighbors, activity, members, as_of)


RECOMMEND_RECENT_UNSEEN_SQL = with_common_ctes("""
    SELECT n.user_name, n.neighbor AS other_user, r.url, n.rank, max(r.time) AS last_created_utc
    FROM merged_closest n JOIN both_layers r ON r.author = n.neighbor
    ANTI JOIN merged_members m ON m.url = r.url AND m.author = n.user_name
    WHERE n.user_name IN (SELECT user_name FROM focus_users) AND r.time > 1448928720 AND r.time <= 1451607120
    GROUP BY ALL
""")


def recommend_from_stored_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2016, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Batch-load the month ending at ``as_of``, replay the feed, and serve the focus users all unseen posts."""
    site = SiteDataset(spark, data_dir)
    batch_layer = BatchLayer(spark, site.output("batch")).build(
        site.history, [MEMBERS, GRAPH, POST_DETAILS], as_of=as_of
    )
    live_layer = LiveLayer(batch_layer, site.output("live"))
    FeedReplayer(site.feed).run(live_layer, "arrival_no")
    return front_end.get_all_unseen_posts(live_layer, site.focus_users)


RECOMMEND_FROM_STORED_LAYERS_SQL = with_common_ctes("""
    WITH stored AS (FROM history WHERE time > 1448928000 AND time <= 1451606400),
    m AS (SELECT url, author FROM stored UNION SELECT url, author FROM live),
    near AS (
        SELECT a.author AS user_name, b.author AS other_user, count(*) AS weight,
               row_number() OVER (PARTITION BY a.author ORDER BY count(*) DESC, b.author DESC) AS rank
        FROM m a JOIN m b ON a.url = b.url AND a.author <> b.author
        WHERE a.author IN (SELECT user_name FROM focus_users) GROUP BY a.author, b.author QUALIFY rank <= 6),
    details AS (
        FROM stored QUALIFY row_number() OVER (PARTITION BY url ORDER BY time DESC, id DESC, retrieved_on DESC) = 1)
    SELECT user_name, other_user, theirs.url, rank, weight, coalesce(t.title, d.title) AS title
    FROM near JOIN m theirs ON theirs.author = other_user
    ANTI JOIN m own ON own.url = theirs.url AND own.author = user_name
    LEFT JOIN live_titles t ON t.url = theirs.url LEFT JOIN details d ON d.url = theirs.url
""")


def recommend_weighted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's top six unseen posts, ranked by the summed edge weight of top neighbors."""
    site = SiteDataset(spark, data_dir)
    return recommend.rank_posts_by_neighbor_weight(
        top_neighbors(site.all_members, site.requests), site.all_members
    )


RECOMMEND_WEIGHTED_POSTS_SQL = with_common_ctes("""
    WITH scored AS (
        SELECT n.user_name, theirs.url, CAST(sum(n.weight) AS BIGINT) AS score, count(*) AS supporters
        FROM merged_closest n JOIN merged_members theirs ON theirs.author = n.neighbor
        ANTI JOIN merged_members own ON own.url = theirs.url AND own.author = n.user_name
        WHERE n.user_name IN (SELECT user_name FROM page_requests) GROUP BY ALL)
    SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY score DESC, url) AS rank,
           url, score, supporters
    FROM scored QUALIFY rank <= 6
""")


def neighbor_shared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts each requested user shares with each top neighbor, with both users' comment counts."""
    site = SiteDataset(spark, data_dir)
    members = site.members_without_repeats()
    return recommend.get_shared_posts(top_neighbors(members, site.requests), members)


NEIGHBOR_SHARED_POSTS_SQL = with_common_ctes("""
    WITH counted AS (SELECT url, author, count(DISTINCT id) AS ids FROM history GROUP BY ALL)
    SELECT n.user_name, n.neighbor, a.url, n.rank, a.ids AS user_comments, b.ids AS neighbor_comments
    FROM closest n JOIN counted a ON a.author = n.user_name JOIN counted b ON b.author = n.neighbor AND b.url = a.url
    WHERE n.user_name IN (SELECT user_name FROM page_requests)
""")


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest archive-based recommendations against the feed, comparing neighbors' earliest and latest posts."""
    site = SiteDataset(spark, data_dir)
    return recommend.backtest(
        materialize(top_neighbors(site.members)), site.history, site.members, site.live
    )


RECOMMENDATION_BACKTEST_SQL = with_common_ctes("""
    WITH candidates AS (
        SELECT 'earliest' AS strategy, author, place, url FROM batch_offers
        UNION ALL
        SELECT 'latest', author,
               row_number() OVER (PARTITION BY author ORDER BY time DESC, id DESC, retrieved_on DESC) AS place, url
        FROM history WHERE time IS NOT NULL QUALIFY place <= 5),
    picks AS (
        SELECT DISTINCT strategy, n.user_name AS author, arg_min(c.url, place) AS url
        FROM closest n JOIN candidates c ON c.author = n.neighbor
        ANTI JOIN members m ON m.url = c.url AND m.author = n.user_name GROUP BY strategy, n.user_name, n.rank)
    SELECT strategy, count(url) AS recommendations, count(DISTINCT author) AS users, count(DISTINCT url) AS posts,
           count(hit) AS hits, count(hit) / nullif(count(url), 0) AS hit_rate
    FROM (VALUES ('earliest'), ('latest')) s(strategy) LEFT JOIN picks USING (strategy)
    LEFT JOIN (SELECT DISTINCT author, url, true AS hit FROM live) USING (author, url) GROUP BY strategy
""")
