"""Ingestion queries for the archive and feed recordings.

Raw input is read from the site's raw lines table, unless the query is given a path to the source files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.functions.names import is_user
from threadkin.functions.times import epoch_millis
from threadkin.operators import reports, sampling
from threadkin.operators.activity import get_forum_comments
from threadkin.plans import ingest, recordings
from threadkin.plans.batch_layer import ACTIVITY
from threadkin.queries.definitions import with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.sources.archive import read_archive, read_submissions
from threadkin.storage.store import Store
from threadkin.streaming.replay import spans


def archive_ingest(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Ingest raw monthly lines into a typed table, quarantine invalid ones, and return each line's status."""
    site = SiteDataset(spark, data_dir)
    store = ingest.ingest_archive(
        spark, files or site.location("archive_lines"), site.output("ingest")
    )
    fields = (
        "id",
        "author",
        "created_utc",
        "subreddit",
        "link_id",
        "body",
        "score",
        "ups",
        "controversiality",
    )
    return ingest.read_line_statuses(store).select(
        "line_id", "year_month", "status", *fields
    )


ARCHIVE_INGEST_SQL = with_common_ctes("""
    SELECT line_id, year_month, status, ok ->> 'id' AS id, ok ->> 'author' AS author,
           CASE WHEN status = 'ok' THEN time END AS created_utc, ok ->> 'subreddit' AS subreddit,
           ok ->> 'link_id' AS link_id, ok ->> 'body' AS body,
           CASE WHEN json_type(ok, 'score') LIKE '%BIGINT' THEN TRY_CAST(ok ->> 'score' AS BIGINT) END AS score,
           CASE WHEN json_type(ok, 'ups') LIKE '%BIGINT' THEN TRY_CAST(ok ->> 'ups' AS BIGINT) END AS ups,
           CASE WHEN json_type(ok, 'controversiality') LIKE '%BIGINT'
                THEN TRY_CAST(ok ->> 'controversiality' AS BIGINT) END AS controversiality
    FROM (SELECT *, CASE WHEN status = 'ok' THEN doc END AS ok FROM lines)
""")


def distinct_users_per_month(
    spark: SparkSession,
    data_dir: str,
    from_month: str = "2014_12",
    files: str | None = None,
) -> DataFrame:
    """Count distinct users and malformed lines in each raw monthly file, starting at ``from_month``."""
    archive_path = files or SiteDataset(spark, data_dir).location("archive_lines")
    return reports.count_monthly_users(read_archive(spark, archive_path, from_month))


DISTINCT_USERS_PER_MONTH_SQL = with_common_ctes("""
    SELECT year_month, count(DISTINCT nullif(doc ->> 'author', '[deleted]')) AS users,
           count(*) FILTER (doc IS NULL) AS bad_lines
    FROM lines WHERE year_month >= '2014_12' GROUP BY ALL
""")


def archive_latest_versions(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Upsert the crawls in ``loads`` batches, newest first, keeping the latest version of each comment."""
    site = SiteDataset(spark, data_dir)
    store = Store(spark, site.output("versions"))
    for crawl_filter in reversed(spans(site.comments, "retrieved_on", loads)):
        ingest.upsert_versions(store, site.comments.filter(crawl_filter))
    return store.read(ingest.CURRENT_COMMENTS)


ARCHIVE_LATEST_VERSIONS_SQL = """
    SELECT id, author, body, score, edited, retrieved_on,
           count(DISTINCT retrieved_on) OVER (PARTITION BY id) AS versions,
           min(retrieved_on) OVER (PARTITION BY id) AS first_retrieved_on
    FROM archive_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
"""


def comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write comments enriched with their month and their post's title and URL, partitioned by month."""
    activity = SiteDataset(spark, data_dir).batch_layer([ACTIVITY]).read(ACTIVITY)
    return activity.select(
        "id",
        F.col("user_name").alias("author"),
        "year_month",
        "created_utc",
        epoch_millis("created_utc").alias("created_ms"),
        *("subreddit", "body", "score", "ups", "controversiality", "title", "url"),
    )


COMMENT_ACTIVITY_SQL = with_common_ctes("""
    SELECT id, author, year_month, time AS created_utc, time * 1000 AS created_ms, subreddit, body,
           score, ups, controversiality, title, url
    FROM history
""")


def assign_posts(
    spark: SparkSession, data_dir: str, pool_json: str | None = None
) -> DataFrame:
    """Assign each comment a post sampled uniformly and deterministically from the start of the submission pool."""
    site = SiteDataset(spark, data_dir)
    comments = site.comments.filter(is_user("author")).select("id", "author").distinct()
    return sampling.assign_posts(
        comments, read_submissions(spark, pool_json or site.location("submissions"))
    )


def subreddit_comments(
    spark: SparkSession, data_dir: str, subreddit_id: str = "t5_zz0000"
) -> DataFrame:
    """Return all archived comments for one subreddit."""
    return get_forum_comments(SiteDataset(spark, data_dir).comments, subreddit_id)


SUBREDDIT_COMMENTS_SQL = """
    SELECT subreddit_id, created_utc, body, link_id, name, parent_id
    FROM archive_comments WHERE subreddit_id = 't5_zz0000'
"""


def bucketed_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as one JSON array per second, then read it back and summarize each line."""
    site = SiteDataset(spark, data_dir)
    recording_path = site.output("recording")
    recordings.record_feed(site.feed, recording_path, site.output("quarantine"))
    return recordings.describe_recording(spark, recording_path)


BUCKETED_JSON_EXPORT_SQL = with_common_ctes("""
    SELECT time AS epoch_second, count(*) AS messages, list(id ORDER BY arrival_no) AS ids,
           CAST(sum(coalesce(strlen(body), 0)) AS BIGINT) AS body_bytes
    FROM feed WHERE time IS NOT NULL GROUP BY time
""")


def replay_publish(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Publish the recorded feeds as JSON messages, capped at 1,000 per recorded second."""
    site = SiteDataset(spark, data_dir)
    published = recordings.publish_recordings(
        spark,
        files or site.location("replay_lines"),
        site.output("messages"),
        site.output("quarantine"),
    )
    return published.select(
        "line_id", "position", "id", "author", "created_utc", "url", "title", "body"
    )


REPLAY_PUBLISH_SQL = with_common_ctes("""
    SELECT line_id, position, message ->> 'id' AS id, message ->> 'author' AS author,
           message ->> 'created_utc' AS created_utc, message ->> 'url' AS url, message ->> 'title' AS title,
           message ->> 'body' AS body
    FROM recorded WHERE position < 1000
""")
