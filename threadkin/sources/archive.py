"""Readers for the comment archive (monthly JSON-lines files named ``YYYY/RC_YYYY-MM``) and the submission pool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.functions.json_text import (
    is_object,
    parse_json_document,
    extract_typed_fields,
)
from threadkin.functions.times import (
    checked_month,
    parse_epoch_seconds,
    month_from_path,
)
from threadkin.sources import schemas
from threadkin.sources.lines import is_table, read_lines


def read_archive(
    spark: SparkSession, path: str, from_month: str | None = None
) -> DataFrame:
    """Read and decode the monthly files, optionally starting at ``from_month``. Other files are not opened."""
    month = month_from_path("source_file")
    month_filter = (
        month.isNotNull() if from_month is None else month >= checked_month(from_month)
    )
    return decode_lines(read_lines(spark, path).filter(month_filter))


def decode_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``year_month``, the comment fields and a ``status`` (``ok`` or the rejection reason).

    Only rejected lines keep their ``raw_line``, for the quarantine table.
    """
    parsed_df = lines_df.select("*", parse_json_document("raw_line").alias("document"))
    decoded_df = parsed_df.select(
        "*",
        month_from_path("source_file").alias("year_month"),
        *extract_typed_fields("document", schemas.COMMENT)
    )
    status = (
        F.when(F.col("year_month").isNull(), "skipped_file")
        .when(~is_object("document"), "malformed")
        .when(F.col("id").isNull(), "no_id")
        .when(parse_epoch_seconds("created_utc").isNull(), "bad_time")
        .otherwise("ok")
    )
    return (
        decoded_df.withColumn("status", status)
        .withColumn("raw_line", F.when(F.col("status") != "ok", F.col("raw_line")))
        .drop("document")
    )


def get_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the valid comments from decoded lines or messages."""
    return decoded_df.filter(F.col("status") == "ok").drop("status")


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected lines or messages, with ``status`` renamed to ``reason``."""
    return decoded_df.filter(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read the submission pool from JSON lines or a Parquet table, skipping lines that are not JSON objects."""
    if is_table(path):
        return spark.read.schema(schemas.SUBMISSION_SCHEMA).parquet(path)
    parsed_df = read_lines(spark, path).select(
        parse_json_document("raw_line").alias("document")
    )
    return parsed_df.filter(is_object("document")).select(
        *extract_typed_fields("document", schemas.SUBMISSION_SCHEMA)
    )
