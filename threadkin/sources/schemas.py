"""Explicit schemas for the site's JSON records. Schema inference is never used."""

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

_TEXT = StringType()
_INTEGER = LongType()
_FLAG = BooleanType()


def _build_struct(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# An archived comment. The site writes created_utc as a string, which is not always a valid timestamp.
COMMENT = _build_struct(
    id=_TEXT,
    name=_TEXT,
    author=_TEXT,
    created_utc=_TEXT,
    link_id=_TEXT,
    parent_id=_TEXT,
    subreddit=_TEXT,
    subreddit_id=_TEXT,
    body=_TEXT,
    score=_INTEGER,
    ups=_INTEGER,
    downs=_INTEGER,
    controversiality=_INTEGER,
    gilded=_INTEGER,
    retrieved_on=_INTEGER,
    edited=_FLAG,
    archived=_FLAG,
    score_hidden=_FLAG,
    distinguished=_TEXT,
    author_flair_text=_TEXT,
    author_flair_css_class=_TEXT,
)

# Required keys of a streamed comment. Their values may be null.
MESSAGE_SCHEMA = _build_struct(
    author=_TEXT,
    created_utc=_TEXT,
    subreddit=_TEXT,
    id=_TEXT,
    body=_TEXT,
    url=_TEXT,
    title=_TEXT,
)

# Optional keys of a streamed comment, kept when present.
MESSAGE_EXTRAS_SCHEMA = _build_struct(name=_TEXT, subreddit_id=_TEXT, ups=_INTEGER)

# A post. Comments reference it by name; pool_no is its position in the submission pool.
SUBMISSION_SCHEMA = _build_struct(name=_TEXT, pool_no=_INTEGER, title=_TEXT, url=_TEXT)

# A record from the comment topic, with its raw payload.
TOPIC_RECORD_SCHEMA = "topic_offset bigint, topic_partition bigint, arrived_at timestamp, message_key string, payload string"

# A decoded comment from the live feed.
FEED_COMMENT_SCHEMA = """
    arrival_no bigint, arrived_at timestamp, id string, name string, author string, created_utc string,
    subreddit string, subreddit_id string, ups bigint, body string, url string, title string
"""

# A line from a raw file.
RAW_LINE_SCHEMA = "line_id bigint, source_file string, raw_line string"

# A request for the recommendation page.
PAGE_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, user_name string"
