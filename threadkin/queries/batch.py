"""Queries that build and incrementally update the batch layer's views."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.functions.times import DAY_SECONDS, to_epoch_day
from threadkin.operators.activity import (
    build_archived_activity,
    filter_source_files_since,
    get_deleted_ids,
)
from threadkin.operators.views import collect_to_arrays
from threadkin.plans import batch_layer as tables
from threadkin.plans import serving
from threadkin.plans.batch_layer import BatchLayer, build_from_archive, merge_crawl_day
from threadkin.plans.monthly_views import MonthlyViews
from threadkin.queries.definitions import edges_sql, with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.sinks.serving import Folder
from threadkin.storage.store import HIGH_COMPRESSION_CODEC, Store

_VIEWS_AND_GRAPH = (
    tables.ACTIVITY,
    tables.MEMBERS,
    tables.GRAPH,
    tables.USER_POSTS,
    tables.POST_USERS,
)


def batch_layer_build(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Rebuild every batch table from the raw lines, or from monthly ``files``, and return each month's graph."""
    site = SiteDataset(spark, data_dir)
    archive_path = files or site.location("archive_lines")
    submissions_path = site.location("submissions")
    layer = build_from_archive(
        spark, archive_path, submissions_path, site.output("batch")
    )
    return layer.read(tables.MONTHLY_GRAPH).select(
        "year_month", "user_name", "neighbor", "weight"
    )


BATCH_LAYER_BUILD_SQL = with_common_ctes("""
    WITH m AS (
        SELECT DISTINCT year_month, s.url, doc ->> 'author' AS author
        FROM lines JOIN submissions s ON (doc ->> 'link_id') = s.name
        WHERE status = 'ok' AND (doc ->> 'author') <> '[deleted]')
    SELECT year_month, a.author AS user_name, b.author AS neighbor, count(*) AS weight
    FROM m a JOIN m b USING (year_month, url) WHERE a.author <> b.author GROUP BY ALL
""")


def refresh_monthly_views(
    spark: SparkSession,
    data_dir: str,
    from_month: str = "2015_12",
    first_built_at: int = 1_450_224_000,
) -> DataFrame:
    """Build views from crawls before ``first_built_at``, refresh ``from_month`` onward, and return table sizes."""
    site = SiteDataset(spark, data_dir)
    views = MonthlyViews(spark, site.output("monthly"))
    views.refresh(site.history.filter(F.col("retrieved_on") < first_built_at))
    recent_activity = build_archived_activity(
        filter_source_files_since(site.comments, from_month), site.submissions
    )
    return views.refresh(recent_activity, from_month).sizes()


REFRESH_MONTHLY_VIEWS_SQL = with_common_ctes(f"""
    WITH stored AS (FROM history WHERE time IS NOT NULL AND (retrieved_on < 1450224000 OR year_month >= '2015_12')),
    graph AS (
        SELECT year_month, count(*) AS edges, CAST(sum(weight) AS BIGINT) AS total_weight
        FROM {edges_sql("stored", "year_month")} GROUP BY ALL)
    SELECT year_month, count(*) AS comments, count(DISTINCT (author, time)) AS user_post_rows,
           count(DISTINCT (url, author)) AS post_user_rows,
           coalesce(max(edges), 0) AS edges, coalesce(max(total_weight), 0) AS total_weight
    FROM stored LEFT JOIN graph USING (year_month) GROUP BY year_month
""")


def daily_incremental_batch(
    spark: SparkSession, data_dir: str, day: int | None = None
) -> DataFrame:
    """Build the layer up to a crawl day (default: latest), merge that day, and return edges that gained weight."""
    site = SiteDataset(spark, data_dir)
    if day is None:
        day = site.comments.agg(
            F.zeroifnull(F.max(to_epoch_day("retrieved_on")))
        ).first()[0]
    prior_activity = site.history.filter(F.col("retrieved_on") < day * DAY_SECONDS)
    return merge_crawl_day(
        site.batch_layer(_VIEWS_AND_GRAPH, prior_activity),
        site.comments,
        site.submissions,
        day,
    )


DAILY_INCREMENTAL_BATCH_SQL = with_common_ctes(f"""
    WITH earlier AS (
        FROM history WHERE floor(retrieved_on / 86400) < (SELECT max(floor(retrieved_on / 86400)) FROM archive))
    SELECT user1, user2, coalesce(old.weight, 0) AS old_weight, edges.weight AS new_weight
    FROM edges LEFT JOIN {edges_sql("earlier")} old USING (user1, user2) WHERE new_weight > old_weight
""")


def graph_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract comments marked as deleted in a later crawl, and return edges whose weight decreased."""
    site = SiteDataset(spark, data_dir)
    return site.batch_layer([tables.ACTIVITY, tables.MEMBERS, tables.GRAPH]).withdraw(
        get_deleted_ids(site.comments)
    )


GRAPH_RETRACTIONS_SQL = with_common_ctes(f"""
    WITH newest AS (FROM archive QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id)),
    remaining AS (FROM history WHERE id NOT IN (SELECT id FROM newest WHERE author = '[deleted]'))
    SELECT user1, user2, edges.weight AS old_weight, coalesce(later.weight, 0) AS new_weight
    FROM edges LEFT JOIN {edges_sql("remaining")} later USING (user1, user2) WHERE new_weight < old_weight
""")


def rolling_batch_layer(
    spark: SparkSession,
    data_dir: str,
    built_as_of: datetime = datetime(2015, 12, 31, tzinfo=timezone.utc),
    as_of: datetime = datetime(2016, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the batch layer over a rolling one-month window, advance it to ``as_of``, and return changed edges."""
    site = SiteDataset(spark, data_dir)
    target_tables = [*_VIEWS_AND_GRAPH, tables.USER_LISTS, tables.POST_LISTS]
    layer = BatchLayer(spark, site.output("batch")).build(
        site.history, target_tables, as_of=built_as_of
    )
    return layer.advance(
        site.history.filter(F.col("created_utc") > int(built_as_of.timestamp())), as_of
    )


ROLLING_BATCH_LAYER_SQL = with_common_ctes(f"""
    SELECT user1, user2, coalesce(old.weight, 0) AS old_weight, coalesce(later.weight, 0) AS new_weight
    FROM {edges_sql("history WHERE time > 1448841600 AND time <= 1451520000")} old
    FULL JOIN {edges_sql("history WHERE time > 1448928000 AND time <= 1451606400")} later USING (user1, user2)
    WHERE old_weight <> new_weight
""")


def user_posts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts-by-user view, with one row per user and comment timestamp."""
    view = (
        SiteDataset(spark, data_dir)
        .batch_layer([tables.USER_POSTS])
        .read(tables.USER_POSTS)
    )
    return view.select(
        "user_name", "created_ms", "url", "subreddit", "title", "year_month", "body"
    )


USER_POSTS_VIEW_SQL = with_common_ctes("""
    SELECT author AS user_name, time * 1000 AS created_ms, url, subreddit, title, year_month, body
    FROM history WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author, time ORDER BY id DESC, retrieved_on DESC) = 1
""")


def post_users_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's latest comment per post, loading earlier months first and then upserting the latest."""
    site = SiteDataset(spark, data_dir)
    latest_month = site.authored.agg(F.max("year_month")).first()[0]
    is_latest_month = F.col("year_month").eqNullSafe(latest_month)
    layer = site.batch_layer(
        [tables.ACTIVITY, tables.POST_USERS], site.history.filter(~is_latest_month)
    )
    layer.merge(site.history.filter(is_latest_month), f"month-{latest_month}")
    view = layer.read(tables.POST_USERS)
    return view.select(
        "url", "user_name", "created_ms", "subreddit", "title", "year_month", "body"
    )


POST_USERS_VIEW_SQL = with_common_ctes("""
    SELECT url, author AS user_name, time * 1000 AS created_ms, subreddit, title, year_month, body
    FROM history WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, author ORDER BY time DESC, id DESC, retrieved_on DESC) = 1
""")


def posts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URLs each user commented on, including duplicates, and read them back as arrays."""
    entries = (
        SiteDataset(spark, data_dir)
        .batch_layer([tables.USER_LISTS])
        .read(tables.USER_LISTS)
    )
    return collect_to_arrays(entries, ["user_name"], "url", "urls").withColumn(
        "comments", F.size("urls").cast("bigint")
    )


POSTS_BY_USER_SQL = with_common_ctes("""
    SELECT author AS user_name, list(url ORDER BY time, id, url) AS urls, count(*) AS comments
    FROM history WHERE time IS NOT NULL GROUP BY author
""")


def users_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each post's ordered list of commenters, including duplicates, as one row per position."""
    entries = (
        SiteDataset(spark, data_dir)
        .batch_layer([tables.POST_LISTS])
        .read(tables.POST_LISTS)
    )
    return entries.select("url", "position", "user_name")


USERS_BY_POST_SQL = with_common_ctes("""
    SELECT url, row_number() OVER (PARTITION BY url ORDER BY time, id, author) - 1 AS position, author AS user_name
    FROM history WHERE time IS NOT NULL
""")


def post_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title and body of each post's latest comment, keyed by URL."""
    details = (
        SiteDataset(spark, data_dir)
        .batch_layer([tables.POST_DETAILS])
        .read(tables.POST_DETAILS)
    )
    return details.selectExpr(
        "url", "title", "body", "created_ms DIV 1000 AS last_created_utc"
    )


POST_DETAILS_SQL = with_common_ctes("""
    SELECT url, title, body, time AS last_created_utc FROM history WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY time DESC, id DESC, retrieved_on DESC) = 1
""")


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the focus users' posts and edges, and the commenters on those posts, in the batch layer."""
    site = SiteDataset(spark, data_dir)
    return site.batch_layer([tables.MEMBERS, tables.GRAPH]).lookup(site.focus_users)


LOOKUP_BY_KEY_SQL = with_common_ctes("""
    WITH own AS (FROM members WHERE author IN (SELECT user_name FROM focus_users))
    SELECT 'user_posts' AS kind, author AS lookup_key, url AS item, comments AS amount FROM own
    UNION ALL SELECT 'post_users', url, author, comments FROM members WHERE url IN (SELECT url FROM own)
    UNION ALL SELECT 'user_edges', user_name, neighbor, weight FROM adjacency SEMI JOIN focus_users USING (user_name)
""")


def serving_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch layer into Parquet sinks that mirror the two serving stores, and return table sizes."""
    site = SiteDataset(spark, data_dir)
    wide_sink, cache_sink = (
        Folder(Store(spark, site.output(name), HIGH_COMPRESSION_CODEC))
        for name in ("wide", "cache")
    )
    serving.export_batch_layer(site.batch_layer(serving.SOURCES), wide_sink, cache_sink)
    return serving.build_load_report(wide_sink, cache_sink)


SERVING_STORE_EXPORT_SQL = with_common_ctes("""
    WITH timed AS (FROM history WHERE time IS NOT NULL),
    pages AS (
        SELECT unnest(range(0, count(*), 1000)) FROM timed GROUP BY author
        UNION ALL SELECT unnest(range(0, count(*), 1000)) FROM timed GROUP BY url
        UNION ALL SELECT 0 FROM closest WHERE rank = 1),
    sizes AS (
        SELECT 'cache' AS table_name, 1 AS size FROM pages
        UNION ALL SELECT 'user_posts', count(DISTINCT time) FROM timed GROUP BY author
        UNION ALL SELECT 'post_users', count(DISTINCT author) FROM timed GROUP BY url
        UNION ALL SELECT 'post_details', 1 FROM timed GROUP BY url
        UNION ALL SELECT 'edges', count(*) FROM adjacency GROUP BY user_name
        UNION ALL SELECT 'top_neighbors', count(*) FROM closest GROUP BY user_name)
    SELECT CASE WHEN table_name = 'cache' THEN 'cache' ELSE 'wide' END AS store, table_name,
           CAST(coalesce(sum(size), 0) AS BIGINT) AS row_count, count(size) AS partitions,
           coalesce(max(size), 0) AS largest_partition
    FROM unnest(['cache', 'user_posts', 'post_users', 'post_details', 'edges', 'top_neighbors']) names(table_name)
    LEFT JOIN sizes USING (table_name) GROUP BY ALL
""")
