"""Ingest the raw archive into typed tables and maintain the latest version of each recrawled comment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.functions.times import parse_epoch_seconds
from threadkin.sources import schemas
from threadkin.sources.archive import (
    get_valid_records,
    decode_lines,
    get_rejected_records,
)
from threadkin.sources.lines import read_numbered_lines
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store, Table

_LINE_COLUMNS = "line_id bigint, source_file string, year_month string"
_COMMENT_TYPES = {
    field.name: field.dataType.simpleString() for field in schemas.COMMENT
} | {"created_utc": "bigint"}
_COMMENT_COLUMNS = ", ".join(
    f"{name} {sql_type}" for name, sql_type in _COMMENT_TYPES.items()
)
_VERSIONED_COLUMNS = ("author", "body", "score", "edited", "retrieved_on")

COMMENTS = Table("comments", f"{_COMMENT_COLUMNS}, {_LINE_COLUMNS}", by_month=True)
REJECTED_LINES = Table("quarantine", f"{_LINE_COLUMNS}, reason string, raw_line string")


def ingest_archive(spark: SparkSession, archive_path: str, output_path: str) -> Store:
    """Decode each raw line once and route it to ``COMMENTS`` (partitioned by month) or ``REJECTED_LINES``."""
    decoded = materialize(decode_lines(read_numbered_lines(spark, archive_path)))
    comments = get_valid_records(decoded).withColumn(
        "created_utc", parse_epoch_seconds("created_utc")
    )
    outputs = {COMMENTS: comments, REJECTED_LINES: get_rejected_records(decoded)}
    store = Store(spark, output_path)
    with store.transaction():
        run_concurrently(
            spark, [partial(store.replace, table, df) for table, df in outputs.items()]
        )
    return store


def read_line_statuses(store: Store) -> DataFrame:
    """Return every ingested line with its ``status``, including the comment fields when the status is ``ok``."""
    rejected = store.read(REJECTED_LINES).withColumnRenamed("reason", "status")
    return (
        store.read(COMMENTS)
        .withColumn("status", F.lit("ok"))
        .unionByName(rejected, allowMissingColumns=True)
    )


def _combine_versions(summaries: DataFrame) -> DataFrame:
    combined = summaries.groupBy("id").agg(
        F.max_by(F.struct(*_VERSIONED_COLUMNS), "retrieved_on").alias("newest"),
        F.sum("versions").alias("versions"),
        F.min("first_retrieved_on").alias("first_retrieved_on"),
    )
    return combined.select("id", "newest.*", "versions", "first_retrieved_on")


CRAWLS = Table("crawls", "id string, retrieved_on bigint")
CURRENT_COMMENTS = Table(
    "current_comments",
    """
    id string, author string, body string, score bigint, edited boolean, retrieved_on bigint,
    versions bigint, first_retrieved_on bigint
    """,
    fold=_combine_versions,
)


def upsert_versions(store: Store, comments: DataFrame) -> None:
    """Upsert crawled comments into ``CURRENT_COMMENTS``. Loads are idempotent and order-independent.

    Previously loaded versions are skipped, and an older version never replaces a newer one.
    """
    version_key = ["id", "retrieved_on"]
    deduplicated = comments.select("id", *_VERSIONED_COLUMNS).distinct()
    new = materialize(deduplicated.join(store.read(CRAWLS), version_key, "left_anti"))
    summaries = _combine_versions(
        new.withColumns(
            {"versions": F.lit(1), "first_retrieved_on": F.col("retrieved_on")}
        )
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            [
                partial(store.append, CRAWLS, new),
                partial(store.append, CURRENT_COMMENTS, summaries),
            ],
        )
