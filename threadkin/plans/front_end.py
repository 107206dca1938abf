"""Compute recommendation page content for batches of requests from the stored layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.operators import graph, recommend
from threadkin.operators.activity import build_user_posts_filter
from threadkin.operators.ego import build_ego_documents
from threadkin.operators.joins import (
    KeyFilter,
    build_key_filter,
    lookup_join,
    repartition_for_fanout,
    tiled_join,
)
from threadkin.operators.neighbors import top_neighbors
from threadkin.operators.ranking import first_per_key
from threadkin.plans.batch_layer import (
    FALLBACK_POOL,
    GRAPH,
    MEMBERS,
    OFFERS,
    POST_DETAILS,
    BatchLayer,
)
from threadkin.sinks.documents import write_documents
from threadkin.storage.scratch import materialize
from threadkin.storage.store import HIGH_COMPRESSION_CODEC, Store, Table
from threadkin.streaming import views as live_views
from threadkin.streaming.live_layer import LiveLayer

RECOMMENDATIONS = Table(
    "recommendations",
    """
    request_id bigint, rank bigint, user_name string, other_user string, url string, title string, is_fallback boolean
    """,
)
FALLBACKS = Table(
    "fallbacks",
    "request_id bigint, draw bigint, other_user string, url string, title string, body string",
)
USER_RECOMMENDATIONS = Table(
    "user_recommendations",
    "user_name string, rank bigint, other_user string, url string, title string, body string",
    ("user_name", "rank"),
)

# Batch tables required to serve requests. Also storing ``GRAPH`` avoids computing neighbors at request time.
SOURCE_TABLES = (MEMBERS, OFFERS, FALLBACK_POOL)


def create_single_request(spark: SparkSession, user_name: str | None) -> DataFrame:
    """Create a single-row requests DataFrame."""
    return (
        spark.range(1, numPartitions=1)
        .toDF("request_id")
        .withColumn("user_name", F.lit(user_name).cast("string"))
    )


def read_merged_adjacency(
    live: LiveLayer, user_filter: KeyFilter | None = None
) -> DataFrame:
    """Read the batch and live graphs and sum their edge weights, optionally filtered by user."""
    return graph.merge_layers(
        live.batch.read(GRAPH, user_filter), live.adjacency(user_filter)
    )


def serve_requests(
    live: LiveLayer, requests: DataFrame | str, output_path: str
) -> Store:
    """Recommend posts from both layers for a DataFrame of requests or a single user name.

    Writes one unseen post from each of the user's top neighbors to ``RECOMMENDATIONS``. Cold-start requests
    (no user name or no neighbors) are flagged there and get randomly sampled comments in ``FALLBACKS``.
    """
    spark, batch = live.spark, live.batch
    if isinstance(requests, str):
        requests = create_single_request(spark, requests)
    user_filter = build_key_filter(requests, "user_name")
    neighbors = _get_top_neighbors(live, requests, user_filter)
    neighbor_filter = build_key_filter(neighbors, "neighbor").on("user_name")
    neighbor_comments = live.store.read(live_views.ACTIVITY, neighbor_filter)
    titles = live.store.read(
        live_views.TITLES, build_key_filter(neighbor_comments, "url")
    )
    offers = recommend.build_layered_offers(
        batch.read(OFFERS, neighbor_filter), neighbor_comments, titles
    )
    recommendations = recommend.recommend(
        neighbors, offers, live.members_of_both_layers(user_filter)
    )

    store = Store(spark, output_path)
    cold_starts = recommend.get_cold_start_requests(requests, neighbors)
    writers = [
        lambda: store.replace(
            RECOMMENDATIONS,
            recommend.build_responses(requests, neighbors, recommendations),
        ),
        lambda: store.replace(
            FALLBACKS, recommend.sample_fallback(cold_starts, batch.read(FALLBACK_POOL))
        ),
    ]
    with store.transaction():
        run_concurrently(spark, writers)
    return store


def get_all_unseen_posts(live: LiveLayer, users: DataFrame | str) -> DataFrame:
    """Return all unseen posts from each user's top neighbors, for a DataFrame of users or a single user name.

    With a one-month batch layer, the result covers the past month. All reads are key lookups.
    The title is the latest one in the live layer, falling back to the batch layer's ``POST_DETAILS``.
    """
    if isinstance(users, str):
        users = create_single_request(live.spark, users)
    user_filter = build_key_filter(users, "user_name")
    neighbors = _get_top_neighbors(live, users, user_filter)
    neighbor_posts = live.members_of_both_layers(
        build_key_filter(neighbors, "neighbor").on("user_name")
    )
    candidates = tiled_join(
        neighbors,
        materialize(neighbor_posts.toDF("url", "neighbor").distinct()),
        "neighbor",
    )
    unseen_posts = materialize(
        recommend.filter_unseen(candidates, live.members_of_both_layers(user_filter))
    )

    post_filter = build_key_filter(unseen_posts, "url")
    archived_titles = live.batch.read(POST_DETAILS, post_filter).selectExpr(
        "url", "title AS archived_title"
    )
    posts_with_titles = recommend.attach_titles(
        unseen_posts, live.store.read(live_views.TITLES, post_filter)
    )
    return lookup_join(posts_with_titles, archived_titles, "url", "left").selectExpr(
        "user_name",
        "neighbor AS other_user",
        "url",
        "rank",
        "weight",
        "coalesce(title, archived_title) AS title",
    )


def build_response_pages(store: Store, requests: DataFrame) -> DataFrame:
    """Build each request's JSON list of recommendations or fallback samples, empty if all posts were seen."""
    fallbacks = store.read(FALLBACKS).withColumnRenamed("draw", "rank")
    entries = (
        store.read(RECOMMENDATIONS)
        .filter("NOT is_fallback")
        .unionByName(fallbacks, allowMissingColumns=True)
    )
    return recommend.build_page_documents(requests, entries, "request_id")


def precompute_recommendations(
    history: DataFrame, members: DataFrame, output_path: str
) -> DataFrame:
    """Store every user's recommendations, keyed by user and computed from the batch layer only."""
    recommendations = recommend.recommend(
        top_neighbors(members), recommend.build_batch_offers(history), members
    )
    return Store(history.sparkSession, output_path, HIGH_COMPRESSION_CODEC).save(
        USER_RECOMMENDATIONS, recommendations
    )


def export_recommendations(
    history: DataFrame, members: DataFrame, users: DataFrame, output_path: str
) -> DataFrame:
    """Write batch recommendations as JSON Lines for the ``users`` who have neighbors."""
    neighbors = materialize(
        top_neighbors(members, recommend.filter_named_requests(users))
    )
    recommendations = recommend.recommend(
        neighbors, recommend.build_batch_offers(history).drop("body"), members
    )
    documents = materialize(
        recommend.build_page_documents(neighbors, recommendations, "user_name")
    )
    write_documents(documents, "user_name", output_path)
    return documents


def export_ego_graphs(
    batch: BatchLayer, users: DataFrame, output_path: str
) -> DataFrame:
    """Write each user's two-hop ego graph as JSON Lines, keeping one neighbor per weight for readability."""

    def read_pruned_adjacency(nodes: DataFrame) -> DataFrame:
        return materialize(
            graph.deduplicate_by_weight(
                batch.read(GRAPH, build_key_filter(nodes, "user_name"))
            )
        )

    first_hop = read_pruned_adjacency(users)
    second_hop = read_pruned_adjacency(
        first_hop.selectExpr("neighbor AS user_name").join(
            users, "user_name", "left_anti"
        )
    )
    documents = materialize(build_ego_documents(first_hop.union(second_hop), users))
    write_documents(documents, "center", output_path)
    return documents


def _get_top_neighbors(
    live: LiveLayer, users: DataFrame, user_filter: KeyFilter
) -> DataFrame:
    """Return top neighbors from the batch and live graphs if they are additive, otherwise from the stored members."""
    if GRAPH in live.batch.store and live.complements_batch_graph:
        return materialize(
            graph.get_top_neighbors(read_merged_adjacency(live, user_filter))
        )
    post_users = materialize(
        live.members_of_both_layers(
            build_user_posts_filter(users, live.members_of_both_layers)
        )
    )
    # Deduplicate in tasks sized by row count, separately from the sorts for both layers' joins.
    members = first_per_key(
        repartition_for_fanout(post_users, post_users.columns, post_users.count()),
        post_users.columns,
        ["url"],
    )
    return materialize(top_neighbors(materialize(members), users))
