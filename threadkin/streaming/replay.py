"""Replays a stored feed as a stream, for backfills and for testing jobs on recorded traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.storage.files import HadoopFileSystem
from threadkin.storage.scratch import make_scratch_path
from threadkin.streaming.job import StreamJob

NUM_DELIVERIES = 3


def spans(
    df: DataFrame, order_column: str, num_ranges: int = NUM_DELIVERIES
) -> list[Column]:
    """Return predicates that split ``df`` into ``num_ranges`` contiguous ranges of a numeric or timestamp column."""
    order_value = F.col(order_column).cast("bigint")
    min_value, max_value = df.agg(
        F.zeroifnull(F.min(order_value)), F.zeroifnull(F.max(order_value))
    ).first()
    boundaries = [
        min_value + (max_value - min_value + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [
        order_value.between(start, next_start - 1)
        for start, next_start in zip(boundaries, boundaries[1:])
    ]


class FeedReplayer:
    """Writes chunks of ``feed`` to the ``inbox`` directory, which ``stream`` reads as a file source."""

    def __init__(self, feed: DataFrame):
        spark = feed.sparkSession
        self.feed = feed
        self.inbox = f"{make_scratch_path(spark, 'inbox')}.parquet"
        HadoopFileSystem(spark, self.inbox).make_folder(self.inbox)
        self.stream = spark.readStream.schema(feed.schema).parquet(self.inbox)

    def deliver(self, predicate: Column) -> None:
        """Append the feed rows matching ``predicate`` to the stream's input directory."""
        self.feed.filter(predicate).write.mode("append").parquet(self.inbox)

    def run(
        self,
        job: StreamJob,
        order_column: str,
        stream: DataFrame | None = None,
        deliveries: int = NUM_DELIVERIES,
    ) -> StreamJob:
        """Replay the whole feed in chunks by ``order_column``, resuming the job from its checkpoint after each.

        Pass ``stream`` to run the job on a stream derived from ``self.stream``.
        """
        for predicate in spans(self.feed, order_column, deliveries):
            self.deliver(predicate)
            job.catch_up(self.stream if stream is None else stream)
        return job
