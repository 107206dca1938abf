"""Common table expressions (CTEs) that define the domain model for the queries' ``*_SQL`` constants."""


def _parse_time_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,10}}') THEN TRY_CAST({expr} AS BIGINT) END"


def _graph_ctes_sql(prefix: str, source: str) -> str:
    return f"""
{prefix}members AS (SELECT url, author, count(*) AS comments FROM {source} GROUP BY ALL),
{prefix}adjacency AS (
    SELECT a.author AS user_name, b.author AS neighbor, count(*) AS weight
    FROM {prefix}members a JOIN {prefix}members b ON a.url = b.url AND a.author <> b.author GROUP BY ALL),
{prefix}edges AS (
    SELECT user_name AS user1, neighbor AS user2, weight FROM {prefix}adjacency WHERE user_name < neighbor),
{prefix}closest AS (
    SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY weight DESC, neighbor DESC) AS rank,
           neighbor, weight
    FROM {prefix}adjacency QUALIFY rank <= 6)"""


_YEAR_MONTH_SQL = "replace(nullif(regexp_extract(source_file, 'RC_([0-9]{4}-[0-9]{2})$', 1), ''), '-', '_')"

_COMMON_CTES = f"""
archive AS (SELECT *, {_parse_time_sql("created_utc")} AS time, {_YEAR_MONTH_SQL} AS year_month FROM archive_comments),
history AS (
    SELECT c.*, s.url, s.title FROM archive c JOIN submissions s ON c.link_id = s.name
    WHERE s.url IS NOT NULL AND c.author <> '[deleted]'),
feed AS (
    SELECT *, {_parse_time_sql("created_utc")} AS time, CAST(floor(epoch(arrived_at) / 10) * 10 AS BIGINT) AS slot
    FROM live_comments),
live AS (SELECT * FROM feed WHERE url IS NOT NULL AND author <> '[deleted]'),
both_layers AS (SELECT url, author, time FROM history UNION ALL SELECT url, author, time FROM live),
parsed_lines AS (
    SELECT line_id, {_YEAR_MONTH_SQL} AS year_month,
           CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_line AS JSON) END AS doc
    FROM archive_lines),
lines AS (
    SELECT *, {_parse_time_sql("(doc ->> 'created_utc')")} AS time,
           CASE WHEN year_month IS NULL THEN 'skipped_file' WHEN doc IS NULL THEN 'malformed'
                WHEN (doc ->> 'id') IS NULL THEN 'no_id' WHEN time IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM parsed_lines),
parsed_messages AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
    FROM topic_messages),
messages AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN NOT list_has_all(json_keys(doc),
                       ['author', 'created_utc', 'subreddit', 'id', 'body', 'url', 'title']) THEN 'missing_key'
                   WHEN coalesce(doc ->> 'author', '[deleted]') = '[deleted]' THEN 'no_author'
                   ELSE 'ok' END AS status
    FROM parsed_messages),
recorded AS (
    SELECT * FROM (
        SELECT line_id, generate_subscripts(elements, 1) - 1 AS position, unnest(elements) AS message
        FROM (SELECT line_id, json_extract(TRY_CAST(raw_line AS JSON), '$[*]') AS elements FROM replay_lines))
    WHERE json_type(message) = 'OBJECT'),
topic AS (
    SELECT doc ->> 'author' AS author, doc ->> 'url' AS url, floor(epoch(arrived_at) / 10) * 10 AS slot
    FROM messages WHERE status = 'ok' AND (doc ->> 'url') IS NOT NULL),
{_graph_ctes_sql("", "history")},
{_graph_ctes_sql("merged_", "both_layers")},
live_titles AS (SELECT url, arg_max(title, arrival_no) AS title FROM live WHERE title IS NOT NULL GROUP BY url),
batch_offers AS (
    SELECT author, row_number() OVER (PARTITION BY author ORDER BY time, id, retrieved_on) AS place,
           'batch' AS layer, url, title, body
    FROM history WHERE time IS NOT NULL QUALIFY place <= 5),
offers AS (
    FROM batch_offers UNION ALL
    SELECT author, 5 + row_number() OVER (PARTITION BY author ORDER BY arrival_no) AS place, 'live', url, t.title, body
    FROM live LEFT JOIN live_titles t USING (url) QUALIFY place <= 10),
batch_picks AS (
    SELECT n.user_name, n.rank, n.neighbor AS other_user, o.url, o.title, o.body
    FROM closest n JOIN batch_offers o ON o.author = n.neighbor
    ANTI JOIN members m ON m.url = o.url AND m.author = n.user_name
    QUALIFY row_number() OVER (PARTITION BY n.user_name, n.rank ORDER BY o.place) = 1)"""


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` in a complete SQL statement that defines the common CTEs."""
    return f"WITH {_COMMON_CTES}\nSELECT * FROM ({query})"


def edges_sql(source: str, group_by: str = "") -> str:
    """Return a subquery for the co-comment edges in ``source``, computed per ``group_by`` value if given."""
    group_prefix = f"{group_by}, " if group_by else ""
    return f"""(
        WITH m AS (SELECT DISTINCT {group_prefix}url, author FROM {source})
        SELECT {group_prefix}a.author AS user1, b.author AS user2, count(*) AS weight
        FROM m a JOIN m b USING ({group_prefix}url) WHERE a.author < b.author GROUP BY ALL)"""
