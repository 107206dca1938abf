"""Publish keyless UTF-8 JSON messages for streaming consumers."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.sources.topic import (
    LINES_PER_FILE,
    PUBLICATION_PREFIX,
    parse_kafka_address,
)


def publish(messages: DataFrame, destination: str, order: Sequence[str]) -> None:
    """Write each ``payload``, sorted by ``order``, to ``kafka://brokers/topic`` or a directory of JSON lines."""
    writer = (
        messages.orderBy(*order)
        .select(F.col("payload").alias("value"))
        .write.mode("append")
    )
    if address := parse_kafka_address(destination):
        brokers, topic = address
        writer.format("kafka").option("kafka.bootstrap.servers", brokers).option(
            "topic", topic
        ).save()
    else:
        output_path = f"{destination}/{PUBLICATION_PREFIX}{time.time_ns() // 1_000_000}"
        writer.option("maxRecordsPerFile", LINES_PER_FILE).text(output_path)
