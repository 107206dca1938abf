"""Post recommendations based on a user's nearest neighbors.

``neighbors`` is always a ranked list (``user_name``, ``rank``, ``neighbor``, ``weight``), and
``members`` records which posts a user has already seen. An *offer* is a candidate post that a user
contributes to their neighbors' recommendations.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadkin.functions.columns import descending
from threadkin.functions.json_text import compact_json
from threadkin.operators.activity import filter_lookback_month, filter_valid_timestamps
from threadkin.operators.graph import PAGE_SIZE
from threadkin.operators.joins import (
    likely_among,
    lookup_join,
    repartition_for_fanout,
    tiled_join,
)
from threadkin.operators.ranking import (
    first_per_key,
    latest_per_key,
    join_first_entries,
    top_per_group,
)
from threadkin.operators.sampling import sample_from_pool
from threadkin.storage.scratch import materialize

# Number of comments per user and layer that are used as offers.
OFFERS_PER_LAYER = 5

# Number of stored comments the fallback samples from, and the suffix appended to their author names.
FALLBACK_POOL_SIZE = 500
FALLBACK_MARK = "*"

_OLDEST_FIRST_ORDER = ("created_utc", "id", "retrieved_on")


def latest_titles(live: DataFrame) -> DataFrame:
    """Return the latest non-null title of each live post, by arrival order."""
    titles = live.filter(F.col("title").isNotNull()).select(
        "url", "title", "arrival_no"
    )
    return latest_per_key(titles, ["url"], ["arrival_no", "title"])


def attach_titles(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Set ``title`` by looking up each url in ``titles``. Unmatched rows get null."""
    return lookup_join(rows.drop("title"), titles.select("url", "title"), "url", "left")


def first_comments(
    history: DataFrame, limit: int = OFFERS_PER_LAYER, latest: bool = False
) -> DataFrame:
    """Return each user's earliest (or ``latest``) archived comments, with their rank as ``place``."""
    order = descending(_OLDEST_FIRST_ORDER) if latest else _OLDEST_FIRST_ORDER
    return top_per_group(
        filter_valid_timestamps(history), ["user_name"], order, limit, "place"
    )


def prefilter_first_comments(history: DataFrame) -> DataFrame:
    """Filter a stored history to a small superset of its ``first_comments``, without sorting or shuffling text."""
    key = ["user_name", *_OLDEST_FIRST_ORDER]
    return likely_among(history, first_comments(history.select(*key)), key)


def build_batch_offers(
    history: DataFrame, limit: int = OFFERS_PER_LAYER, latest: bool = False
) -> DataFrame:
    """Build batch-layer offers from each user's ``first_comments``."""
    comments = first_comments(history, limit, latest)
    return comments.select(
        "user_name", "place", F.lit("batch").alias("layer"), "url", "title", "body"
    )


def build_layered_offers(
    history: DataFrame,
    live: DataFrame,
    titles: DataFrame,
    limit: int = OFFERS_PER_LAYER,
) -> DataFrame:
    """Append each user's first live comments, with current titles, to the output of ``build_batch_offers``."""
    live_comments = attach_titles(
        top_per_group(live, ["user_name"], ["arrival_no", "id"], limit, "place"), titles
    )
    live_offers = live_comments.select(
        "user_name", F.col("place") + limit, F.lit("live"), "url", "title", "body"
    )
    return build_batch_offers(history, limit).union(live_offers)


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Keep the first offer per user and post, and assign a consecutive ``position`` starting at 1."""
    position = (
        F.row_number()
        .over(Window.partitionBy("user_name").orderBy("place"))
        .cast("bigint")
    )
    return first_per_key(offers, ["user_name", "url"], ["place"]).withColumn(
        "position", position
    )


def join_neighbor_offers(neighbors: DataFrame, offers: DataFrame) -> DataFrame:
    """Join each user to their neighbors' offers, with the neighbor as ``other_user``."""
    user_neighbors = neighbors.select(
        "user_name", "rank", F.col("neighbor").alias("other_user")
    )
    return lookup_join(
        user_neighbors,
        offers.withColumnRenamed("user_name", "other_user"),
        "other_user",
    )


def filter_unseen(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Keep only the candidate posts that the user has never commented on."""
    return candidates.join(members, ["url", "user_name"], "left_anti")


def recommend(neighbors: DataFrame, offers: DataFrame, members: DataFrame) -> DataFrame:
    """Return the first unseen offer from each neighbor. Neighbors without one leave a gap in the ranks."""
    # Each offer fans out to many users, so join its text columns only after selection.
    offers = materialize(offers)
    unseen_offers = filter_unseen(
        join_neighbor_offers(neighbors, offers.select("user_name", "place", "url")),
        members,
    )
    first_unseen = unseen_offers.groupBy("user_name", "rank", "other_user").agg(
        F.min("place").alias("place")
    )
    recommendations = lookup_join(
        first_unseen,
        offers.withColumnRenamed("user_name", "other_user"),
        ["other_user", "place"],
    )
    text_cols = [name for name in ("title", "body") if name in offers.columns]
    return recommendations.select("user_name", "rank", "other_user", "url", *text_cols)


def filter_named_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose ``user_name`` is neither null nor empty."""
    return requests.filter(F.col("user_name") != "")


def get_cold_start_requests(
    requests: DataFrame, connected_users: DataFrame
) -> DataFrame:
    """Return requests that have no user name or whose user is not in ``connected_users``."""
    return lookup_join(
        requests,
        filter_named_requests(connected_users).select("user_name").distinct(),
        "user_name",
        "left_anti",
    )


def build_responses(
    requests: DataFrame, neighbors: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return each request's recommendations, or a single rank-0 fallback row for a cold-start request."""
    request_keys = requests.select("request_id", "user_name")
    personalized = lookup_join(
        filter_named_requests(request_keys), recommendations, "user_name"
    ).withColumn("is_fallback", F.lit(False))
    cold_start = get_cold_start_requests(request_keys, neighbors).withColumns(
        {"rank": F.lit(0), "is_fallback": F.lit(True)}
    )
    responses = personalized.unionByName(cold_start, allowMissingColumns=True)
    return responses.select(
        "request_id", "rank", "user_name", "other_user", "url", "title", "is_fallback"
    )


def fallback_pool(history: DataFrame, size: int = FALLBACK_POOL_SIZE) -> DataFrame:
    """Sample comments deterministically. Sampling the union of two pools equals sampling their combined inputs."""
    return history.orderBy(*_pseudorandom_order()).limit(size)


def sample_fallback(
    requests: DataFrame,
    history: DataFrame,
    num_draws: int = PAGE_SIZE,
    pool_size: int = FALLBACK_POOL_SIZE,
) -> DataFrame:
    """Deterministically sample comments for each request from the ``fallback_pool`` of ``history``."""
    draws = requests.select(
        "request_id",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(num_draws))).alias("draw"),
    )
    marked_author = F.concat("user_name", F.lit(FALLBACK_MARK)).alias("other_user")
    comments = history.select(
        "id", "retrieved_on", marked_author, "url", "title", "body"
    )
    sampled = sample_from_pool(
        draws, comments, _pseudorandom_order(), pool_size, seed=["request_id", "draw"]
    )
    return sampled.select("request_id", "draw", "other_user", "url", "title", "body")


def build_page_documents(
    pages: DataFrame, recommendations: DataFrame, key: str
) -> DataFrame:
    """Build one front-end JSON array per ``key`` value in ``pages``, empty if it has no recommendations."""
    entry = F.struct(
        F.col("other_user").alias("otherUser"), F.col("url").alias("URL"), "title"
    ).alias("entry")
    ranked = recommendations.select(key, F.struct("rank", entry).alias("pick"))
    page_entries = (
        ranked.unionByName(pages.select(key), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("pick"))["entry"].alias("list"))
    )
    return page_entries.select(
        key,
        F.size("list").cast("bigint").alias("entries"),
        compact_json("list").alias("document"),
    )


def get_recent_unseen_posts(
    neighbors: DataFrame, activity: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all unseen posts that the (materialized) ``neighbors`` commented on in the month up to ``as_of``."""
    neighbor_activity = (
        filter_lookback_month(activity, as_of)
        .withColumnRenamed("user_name", "neighbor")
        .join(neighbors, "neighbor", "left_semi")
    )
    neighbor_posts = materialize(
        neighbor_activity.groupBy("neighbor", "url").agg(
            F.max("created_utc").alias("last_created_utc")
        )
    )
    candidates = tiled_join(neighbors, neighbor_posts, "neighbor").withColumnRenamed(
        "neighbor", "other_user"
    )
    return filter_unseen(candidates, members).select(
        "user_name", "other_user", "url", "rank", "last_created_utc"
    )


def rank_posts_by_neighbor_weight(
    neighbors: DataFrame, members: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return each user's top ``k`` unseen posts, scored by the total weight of the neighbors who commented on them.

    A bot is a neighbor of many users and has a huge number of posts, so a user's most active neighbor is never
    fully expanded. Posts unique to that neighbor all tie, and ties are broken by ascending url. Since the user
    has seen exactly ``weight`` of the neighbor's posts, only the first ``weight + k`` can reach the top ``k``.
    """
    neighbor_posts = members.select(F.col("user_name").alias("neighbor"), "url")
    activity_window = Window.partitionBy("user_name").orderBy(
        F.desc("count"), "neighbor"
    )
    with_counts = lookup_join(
        neighbors, neighbor_posts.groupBy("neighbor").count(), "neighbor"
    )
    busiest_cols = {
        f"busiest_{name}": F.first(name).over(activity_window)
        for name in ("neighbor", "weight")
    }
    with_busiest = materialize(with_counts.withColumns(busiest_cols))
    busiest = with_busiest.filter("neighbor = busiest_neighbor")
    others = with_busiest.filter("neighbor != busiest_neighbor")
    estimated_rows = with_busiest.selectExpr(
        f"zeroifnull(sum(if(neighbor = busiest_neighbor, weight + {k}, count)))"
    ).first()[0]

    candidate_key = ["url", "user_name", *busiest_cols]
    from_others = tiled_join(others, neighbor_posts, "neighbor").select(
        *candidate_key, "weight"
    )
    busiest_posts = neighbor_posts.join(
        busiest.select("neighbor").distinct(), "neighbor", "left_semi"
    )
    first_posts = join_first_entries(
        busiest, F.col("weight") + k, busiest_posts, ["neighbor"], ["url"]
    )
    from_busiest = first_posts.select(*candidate_key, F.lit(0))
    candidates = (
        repartition_for_fanout(
            from_others.union(from_busiest), ["url", "user_name"], estimated_rows
        )
        .groupBy(*candidate_key)
        .agg(
            F.sum("weight").alias("score"),
            F.count_if(F.col("weight") > 0).alias("supporters"),
        )
    )

    busiest_lookup = neighbor_posts.selectExpr(
        "url", "neighbor AS busiest_neighbor", "1 AS backed"
    )
    scored = (
        repartition_for_fanout(
            filter_unseen(candidates, members),
            ["url", "busiest_neighbor"],
            estimated_rows,
        )
        .join(busiest_lookup, ["url", "busiest_neighbor"], "left")
        .fillna({"backed": 0})
        .withColumns(
            {
                "score": F.expr("score + backed * busiest_weight"),
                "supporters": F.expr("supporters + backed"),
            }
        )
    )
    top_posts = top_per_group(scored, ["user_name"], ["score desc", "url"], k)
    return top_posts.select("user_name", "rank", "url", "score", "supporters")


def get_shared_posts(neighbors: DataFrame, members: DataFrame) -> DataFrame:
    """Return the posts each user-neighbor pair shares, with both ``comments`` counts, to explain a recommendation."""
    user_posts = members.selectExpr("user_name", "url", "comments AS user_comments")
    neighbor_posts = members.selectExpr(
        "user_name AS neighbor", "url", "comments AS neighbor_comments"
    )
    shared = lookup_join(user_posts, neighbors, "user_name").join(
        neighbor_posts, ["url", "neighbor"]
    )
    return shared.select(
        "user_name", "neighbor", "url", "rank", "user_comments", "neighbor_comments"
    )


def backtest(
    neighbors: DataFrame, history: DataFrame, members: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute the hit rates of the earliest- and latest-post strategies against later comments in ``holdout``."""
    actuals = (
        holdout.select("url", "user_name").distinct().withColumn("hit", F.lit(True))
    )

    def evaluate_strategy(strategy: str) -> DataFrame:
        recommendations = recommend(
            neighbors, build_batch_offers(history, latest=strategy == "latest"), members
        )
        labeled = (
            recommendations.select("url", "user_name")
            .distinct()
            .join(actuals, ["url", "user_name"], "left")
        )
        return labeled.agg(
            F.lit(strategy).alias("strategy"),
            F.count("*").alias("recommendations"),
            F.count_distinct("user_name").alias("users"),
            F.count_distinct("url").alias("posts"),
            F.count("hit").alias("hits"),
        )

    metrics = reduce(DataFrame.union, map(evaluate_strategy, ("earliest", "latest")))
    return metrics.withColumn("hit_rate", F.try_divide("hits", "recommendations"))


def _pseudorandom_order() -> list[Column | str]:
    return [F.xxhash64("id", "retrieved_on"), "id", "retrieved_on"]
