"""Subscribe to the comment topic and decode its messages."""

from functools import reduce
from operator import and_
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.functions.json_text import (
    has_key,
    is_object,
    parse_json_document,
    extract_typed_fields,
)
from threadkin.functions.names import is_user
from threadkin.sources import schemas
from threadkin.sources.lines import is_table

# Messages that arrive in the same millisecond are ordered by their offset modulo this value.
_OFFSETS_PER_MILLISECOND = 1_000_000

# Each published batch is a directory named by epoch milliseconds. Spark numbers its files by task and file counter.
PUBLICATION_PREFIX = "published-"
LINES_PER_FILE = 10_000
_PUBLISHED_FILE_PATTERN = (
    rf"/{PUBLICATION_PREFIX}([0-9]+)/part-([0-9]+)-[^/]*c([0-9]+)\.txt\z"
)


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Parse ``kafka://host:port,host:port/topic`` into brokers and topic. Return None for any other location."""
    address = urlsplit(location)
    return (
        (address.netloc, address.path.strip("/")) if address.scheme == "kafka" else None
    )


def read_topic_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream topic records from Kafka, a ``.parquet`` directory of records, or a directory of JSON lines.

    ``options`` are passed to Spark's reader, for example ``startingOffsets`` or ``maxFilesPerTrigger``.
    JSON lines preserve publish order. Files from other writers use their modification time as the
    arrival time, keep their line order, and must each fit in memory.
    """
    reader = spark.readStream.options(**options)
    if address := parse_kafka_address(source):
        brokers, topic = address
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
        )
        return kafka_to_topic_records(reader.load())
    if is_table(source):
        return reader.schema(schemas.TOPIC_RECORD_SCHEMA).parquet(source)
    return _files_to_topic_records(
        reader.text(source, wholetext=True, recursiveFileLookup=True)
    )


def kafka_to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return kafka_df.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def decode_records(records_df: DataFrame) -> DataFrame:
    """Add the feed comment columns and a ``status`` (``ok`` or the rejection reason).

    Invalid messages never raise an error. Only rejected ones keep their ``payload``, for the quarantine table.
    """
    parsed_df = records_df.select("*", parse_json_document("payload").alias("document"))
    decoded_df = parsed_df.select(
        "*",
        *extract_typed_fields("document", schemas.MESSAGE_SCHEMA),
        *extract_typed_fields("document", schemas.MESSAGE_EXTRAS_SCHEMA),
    )
    has_required_keys = reduce(
        and_, [has_key("document", name) for name in schemas.MESSAGE_SCHEMA.names]
    )
    status = (
        F.when(~is_object("document"), "malformed")
        .when(~has_required_keys, "missing_key")
        .when(~is_user("author"), "no_author")
        .otherwise("ok")
    )
    offset_tiebreaker = F.pmod(
        F.coalesce("topic_offset", F.lit(0)), F.lit(_OFFSETS_PER_MILLISECOND)
    )
    arrival_no = (
        F.unix_millis("arrived_at") * _OFFSETS_PER_MILLISECOND + offset_tiebreaker
    )
    return (
        decoded_df.withColumns({"status": status, "arrival_no": arrival_no})
        .withColumn("payload", F.when(F.col("status") != "ok", F.col("payload")))
        .drop("document")
    )


def _files_to_topic_records(files_df: DataFrame) -> DataFrame:
    """Split whole files into one record per line. Arrival times in a published batch are offset by 1 ms per task."""
    published_ms, task_index, file_index = (
        F.regexp_extract(
            "_metadata.file_path", _PUBLISHED_FILE_PATTERN, group
        ).try_cast("long")
        for group in (1, 2, 3)
    )
    lines_df = files_df.filter("value != ''").select(
        (F.zeroifnull(file_index) * LINES_PER_FILE).alias("first_offset"),
        F.coalesce(
            F.timestamp_millis(published_ms + task_index),
            "_metadata.file_modification_time",
        ).alias("arrived_at"),
        F.posexplode(
            F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
        ).alias("line", "payload"),
    )
    return lines_df.selectExpr(
        "first_offset + line AS topic_offset",
        "bigint(NULL) AS topic_partition",
        "arrived_at",
        "string(NULL) AS message_key",
        "payload",
    )
