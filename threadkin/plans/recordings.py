"""Record a comment feed as one JSON array per second, and replay those recordings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.functions.json_text import compact_json
from threadkin.functions.times import parse_epoch_seconds
from threadkin.sinks.messages import publish
from threadkin.sources.archive import get_valid_records, get_rejected_records
from threadkin.sources.lines import read_lines, read_numbered_lines
from threadkin.sources.recordings import parse_message_fields, explode_messages
from threadkin.storage.scratch import materialize

# Default limit on the messages published per recorded second.
MESSAGES_PER_SECOND = 1000

_RECORDED_COLUMNS = (
    "id",
    "name",
    "author",
    "created_utc",
    "subreddit",
    "subreddit_id",
    "ups",
    "body",
    "url",
    "title",
)


def record_feed(feed: DataFrame, output_path: str, quarantine_path: str) -> None:
    """Write one line per second of event time, containing that second's comments in arrival order.

    Comments without a valid timestamp are written to ``quarantine_path`` instead.
    """
    epoch_second = parse_epoch_seconds("created_utc").alias("second")
    entry = F.struct(
        "arrival_no", compact_json(F.struct(*_RECORDED_COLUMNS)).alias("text")
    )
    sorted_payloads = F.sort_array(F.collect_list(entry))["text"]
    line = F.concat(F.lit("["), F.array_join(sorted_payloads, ","), F.lit("]")).alias(
        "line"
    )
    lines = (
        feed.filter(epoch_second.isNotNull())
        .groupBy(epoch_second)
        .agg(line)
        .select("line")
    )
    rejected = feed.filter(epoch_second.isNull()).withColumn(
        "reason", F.lit("bad_time")
    )
    run_concurrently(
        feed.sparkSession,
        [
            partial(lines.write.text, output_path),
            partial(rejected.write.parquet, quarantine_path),
        ],
    )


def describe_recording(spark: SparkSession, path: str) -> DataFrame:
    """Return the epoch second, message count, ordered message IDs and total body bytes of each recorded line."""
    messages = F.from_json(
        "raw_line", "array<struct<id: string, created_utc: string, body: string>>"
    )
    body_bytes = F.aggregate(
        "messages.body",
        F.lit(0).cast("bigint"),
        lambda acc, body: acc + F.zeroifnull(F.octet_length(body)),
    )
    return (
        read_lines(spark, path)
        .select(messages.alias("messages"))
        .select(
            parse_epoch_seconds(F.get("messages.created_utc", 0)).alias("epoch_second"),
            F.size("messages").cast("bigint").alias("messages"),
            F.col("messages.id").alias("ids"),
            body_bytes.alias("body_bytes"),
        )
    )


def publish_recordings(
    spark: SparkSession,
    recordings_path: str,
    destination: str,
    quarantine_path: str,
    max_per_second: int | None = MESSAGES_PER_SECOND,
) -> DataFrame:
    """Publish and return the first ``max_per_second`` messages of each recorded second, or all if ``None``.

    Lines that are not a single JSON array are appended to the table at ``quarantine_path``.
    """
    exploded = materialize(
        explode_messages(read_numbered_lines(spark, recordings_path), max_per_second)
    )
    rejected = get_rejected_records(exploded).select(
        "line_id", "source_file", "reason", "raw_line"
    )
    publish_valid = partial(
        publish, get_valid_records(exploded), destination, ["line_id", "position"]
    )
    run_concurrently(
        spark,
        [publish_valid, partial(rejected.write.parquet, quarantine_path, "append")],
    )
    return parse_message_fields(
        get_valid_records(exploded).select("line_id", "position", "payload")
    )


def publish_feed(feed: DataFrame, destination: str) -> None:
    """Publish decoded comments directly, without recording them first."""
    publish(
        feed.withColumn("payload", compact_json(F.struct(*_RECORDED_COLUMNS))),
        destination,
        ["arrival_no"],
    )
