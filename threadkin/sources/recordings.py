"""Recorded feeds: text files with one line per second, each a JSON array of that second's messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.json_text import (
    array_elements,
    is_object,
    parse_json_document,
    extract_typed_fields,
)
from threadkin.sources import schemas


def explode_messages(lines_df: DataFrame, per_second: int | None = None) -> DataFrame:
    """Explode each line into messages, optionally limited to its first ``per_second`` elements.

    Each message has ``status`` ``ok``, its ``position`` in the array and its JSON text as ``payload``.
    Non-object elements are dropped but still occupy a position. A line that is not a single JSON
    array produces one row with ``status`` ``not_an_array`` and its ``raw_line``.
    """
    parsed_df = lines_df.select("*", parse_json_document("raw_line").alias("document"))
    arrays_df = parsed_df.withColumn("elements", array_elements("document"))
    is_malformed = F.col("elements").isNull()
    selected_elements = (
        F.col("elements") if per_second is None else F.slice("elements", 1, per_second)
    )
    exploded_df = arrays_df.select(
        "line_id",
        "source_file",
        F.when(is_malformed, "not_an_array").otherwise("ok").alias("status"),
        F.when(is_malformed, F.col("raw_line")).alias("raw_line"),
        F.posexplode_outer(selected_elements).alias("position", "element"),
    )
    return (
        exploded_df.filter((F.col("status") != "ok") | is_object("element"))
        .withColumns(
            {
                "position": F.col("position").cast("bigint"),
                "payload": F.to_json("element"),
            }
        )
        .drop("element")
    )


def parse_message_fields(messages_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with the core message fields, without validating the message."""
    passthrough_cols = [name for name in messages_df.columns if name != "payload"]
    parsed_df = messages_df.select(
        *passthrough_cols, parse_json_document("payload").alias("document")
    )
    return parsed_df.select(
        *passthrough_cols, *extract_typed_fields("document", schemas.MESSAGE_SCHEMA)
    )
