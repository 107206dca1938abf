"""Reports on the archive, subreddits and the user graph."""

from pyspark.sql import DataFrame, SparkSession

from threadkin.operators import reports
from threadkin.operators.churn import compute_edge_churn
from threadkin.queries.definitions import edges_sql, with_common_ctes
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly data quality: rows, users, duplicates, invalid timestamps, wrong-month rows and missing posts."""
    site = SiteDataset(spark, data_dir)
    return reports.summarize_archive_quality(site.comments, site.submissions)


ARCHIVE_QUALITY_REPORT_SQL = with_common_ctes("""
    SELECT year_month, count(*) AS comments, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT nullif(c.author, '[deleted]')) AS users,
           count(*) FILTER (nullif(c.author, '[deleted]') IS NULL) AS no_author,
           count(*) FILTER (time IS NULL) AS bad_time,
           count(*) FILTER (strftime(make_timestamp(time * 1000000), '%Y_%m') <> year_month) AS wrong_month,
           count(*) FILTER (s.url IS NULL) AS no_post
    FROM archive c LEFT JOIN submissions s ON c.link_id = s.name GROUP BY year_month
""")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first active month."""
    return reports.compute_retention_cohorts(SiteDataset(spark, data_dir).authored)


USER_RETENTION_COHORTS_SQL = with_common_ctes("""
    WITH months AS (
        SELECT DISTINCT author, year_month, min(year_month) OVER (PARTITION BY author) AS cohort
        FROM archive WHERE author <> '[deleted]'),
    sizes AS (SELECT cohort, count(DISTINCT author) AS cohort_users FROM months GROUP BY cohort)
    SELECT cohort, year_month, count(*) AS users, cohort_users, count(*) / cohort_users AS retention
    FROM months JOIN sizes USING (cohort) GROUP BY cohort, year_month, cohort_users
""")


def top_posts_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six posts per subreddit and month, ranked by distinct commenters."""
    return reports.get_top_posts_per_forum(SiteDataset(spark, data_dir).history)


TOP_POSTS_PER_SUBREDDIT_SQL = with_common_ctes("""
    WITH posts AS (
        SELECT year_month, subreddit_id, url, count(DISTINCT author) AS users, count(*) AS comments,
               CAST(sum(coalesce(score, 0)) AS BIGINT) AS total_score
        FROM (FROM history QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)
        WHERE subreddit_id IS NOT NULL GROUP BY ALL)
    SELECT year_month, subreddit_id,
           row_number() OVER (PARTITION BY year_month, subreddit_id ORDER BY users DESC, comments DESC, url) AS rank,
           url, users, comments, total_score
    FROM posts QUALIFY rank <= 6
""")


def post_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all posts by the number of user pairs they generate, to detect hot keys before a graph build."""
    return reports.rank_posts_by_pair_count(SiteDataset(spark, data_dir).members_by())


POST_PAIR_LOAD_SQL = with_common_ctes("""
    SELECT *, row_number() OVER by_load AS rank, CAST(sum(pairs) OVER by_load AS BIGINT) AS cumulative_pairs
    FROM (SELECT url, count(*) AS comments, count(DISTINCT author) AS users, users * (users - 1) // 2 AS pairs
          FROM history GROUP BY url)
    WINDOW by_load AS (ORDER BY pairs DESC, url)
""")


def edge_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges added, retained and lost month over month."""
    return compute_edge_churn(
        materialize(SiteDataset(spark, data_dir).members_by("year_month"))
    )


EDGE_CHURN_BY_MONTH_SQL = with_common_ctes(f"""
    WITH monthly AS (SELECT year_month, user1, user2, true AS is_now FROM {edges_sql("history", "year_month")}),
    carried AS (
        SELECT strftime(strptime(year_month, '%Y_%m') + INTERVAL 1 MONTH, '%Y_%m') AS year_month, user1, user2,
               true AS was_before
        FROM monthly)
    SELECT year_month, count(is_now) AS edges, count(is_now AND was_before) AS kept,
           count(is_now) - kept AS added, count(was_before) - kept AS lost
    FROM (SELECT DISTINCT year_month FROM history)
    LEFT JOIN (FROM monthly FULL JOIN carried USING (year_month, user1, user2)) USING (year_month) GROUP BY year_month
""")


def related_posts(
    spark: SparkSession, data_dir: str, max_posts_per_user: int = 500
) -> DataFrame:
    """For each post, return the six posts that share the most commenters with it."""
    return reports.find_related_posts(
        SiteDataset(spark, data_dir).members, max_posts_per_user
    )


RELATED_POSTS_SQL = with_common_ctes("""
    WITH m AS (FROM members QUALIFY count(*) OVER (PARTITION BY author) <= 500)
    SELECT a.url, row_number() OVER (PARTITION BY a.url ORDER BY count(*) DESC, b.url) AS rank,
           b.url AS related_url, count(*) AS shared_users
    FROM m a JOIN m b ON a.author = b.author AND a.url <> b.url GROUP BY a.url, b.url QUALIFY rank <= 6
""")


def subreddit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared user count and Jaccard similarity for each pair of overlapping subreddits."""
    return reports.compute_forum_overlap(SiteDataset(spark, data_dir).authored)


SUBREDDIT_OVERLAP_SQL = """
    WITH visits AS (
        SELECT subreddit_id, author, count(*) OVER (PARTITION BY subreddit_id) AS users FROM archive_comments
        WHERE author <> '[deleted]' AND subreddit_id IS NOT NULL GROUP BY subreddit_id, author)
    SELECT a.subreddit_id AS subreddit1, b.subreddit_id AS subreddit2, count(*) AS shared_users,
           count(*) / (a.users + b.users - count(*)) AS jaccard
    FROM visits a JOIN visits b ON a.author = b.author AND a.subreddit_id < b.subreddit_id
    GROUP BY a.subreddit_id, b.subreddit_id, a.users, b.users
"""
