"""Streaming job runner that commits all output tables atomically once per micro-batch.

A job is a list of *steps*: plain functions that take a ``MicroBatch`` and queue table writes.
Each commit records the batch id, so a micro-batch that Spark replays after a crash has no
effect, and readers never see a partial micro-batch.

Steps read previous state only by key, from tables that are sorted by that key and use tiered compaction.
The cost of a micro-batch therefore scales with its own size, not with the history or the stream so far.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadkin.concurrency import run_concurrently
from threadkin.operators.activity import build_live_activity
from threadkin.operators.joins import KeyFilter, build_key_filter
from threadkin.sources.archive import get_valid_records
from threadkin.storage.scratch import checkpoint
from threadkin.storage.store import HIGH_COMPRESSION_CODEC, Store, Table, Transform

DEFAULT_INTERVAL = "10 seconds"


class MicroBatch:
    """Context passed to each step: the incoming rows and the table state as of the previous micro-batch."""

    def __init__(self, df: DataFrame, store: Store):
        self._arriving = df
        self._store = store
        self.writes: dict[Table, Callable[[], None]] = {}
        self._appended: dict[Table, tuple[DataFrame, bool]] = {}
        self.notes = dict(store.notes)
        # Increases with every commit, so it can serve as the version of upserted rows.
        self.version = store.version + 1

    @cached_property
    def rows(self) -> DataFrame:
        """The input rows, checkpointed so they are read and decoded only once."""
        return checkpoint(self._arriving)

    @cached_property
    def comments(self) -> DataFrame:
        """The feed comments: the valid rows if the input is decoded topic records, otherwise all rows."""
        return (
            get_valid_records(self.rows) if "status" in self.rows.columns else self.rows
        )

    @cached_property
    def activity(self) -> DataFrame:
        """The comments that have an author and a post."""
        return build_live_activity(self.comments)

    @cached_property
    def first_slot(self) -> int | None:
        """The earliest arrival slot, or None if there is no activity."""
        return self.activity.agg(F.min("slot")).first()[0]

    @cached_property
    def on_posts(self) -> KeyFilter:
        """A key filter for the posts commented on in this micro-batch."""
        return build_key_filter(self.activity, "url")

    @cached_property
    def on_users(self) -> KeyFilter:
        """A key filter for the users who commented in this micro-batch."""
        return build_key_filter(self.activity, "user_name")

    def read(self, table: Table, row_filter: Transform | None = None) -> DataFrame:
        """Read a table, excluding this micro-batch's pending writes."""
        return self._store.read(table, row_filter)

    def append(self, table: Table, df: DataFrame, folded: bool = True) -> None:
        """Queue an append. Steps that share a table must queue the same rows, which are written once."""
        self._appended[table] = df, folded
        self.writes[table] = partial(self._store.append, table, df, folded)

    def appended(self, table: Table) -> DataFrame:
        """Return the rows an earlier step queued for a table, checkpointed to avoid recomputing them on write."""
        df, folded = self._appended[table]
        df = checkpoint(df)
        self.append(table, df, folded)
        return df

    def replace(self, table: Table, df: DataFrame) -> None:
        """Queue a full overwrite of a small table."""
        self.writes[table] = partial(self._store.replace, table, df)


Step = Callable[[MicroBatch], None]

# Reads the batch layer's members, optionally filtered by post or by user.
HistoryReader = Callable[[KeyFilter | None], DataFrame]


class StreamJob:
    """Runs steps on a stream, storing their tables and the streaming checkpoint under ``location``."""

    def __init__(self, spark: SparkSession, location: str, steps: Sequence[Step]):
        self.spark = spark
        self.store = Store(spark, location, HIGH_COMPRESSION_CODEC)
        self.steps = steps
        self.checkpoint = f"{self.store.root}/_checkpoint"

    @property
    def last_batch_id(self) -> int:
        """The id of the last committed micro-batch, or -1 if there is none."""
        return self.store.notes.get("batch_id", -1)

    def read(self, table: Table, row_filter: Transform | None = None) -> DataFrame:
        """Read a table as of the last committed micro-batch. Safe to call while the stream runs."""
        return Store(self.spark, self.store.root).read(table, row_filter)

    def start(
        self,
        stream: DataFrame,
        interval: str | None = DEFAULT_INTERVAL,
        on_commit: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, it stops after processing all available input."""
        self._prepare_checkpoint()

        def process_batch(df: DataFrame, batch_id: int) -> None:
            self.process(df, batch_id)
            if on_commit:
                on_commit()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the checkpoint, then return."""
        self.start(stream, interval=None).awaitTermination()

    def process(self, df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it has already been committed."""
        if batch_id > self.last_batch_id:
            self.apply(self.steps, df, batch_id=batch_id)
        else:
            # Stateful operators commit their own state only if their output is consumed.
            df.write.format("noop").mode("append").save()

    def apply(self, steps: Sequence[Step], df: DataFrame, **metadata) -> None:
        """Run the steps on ``df`` and commit their queued writes in one transaction."""
        batch = MicroBatch(df, self.store)
        for step in steps:
            step(batch)
        with self.store.transaction(**batch.notes | metadata):
            run_concurrently(self.spark, batch.writes.values())
            run_concurrently(
                self.spark,
                [partial(self.store.compact_in_tiers, table) for table in batch.writes],
            )

    def _prepare_checkpoint(self) -> None:
        if self.last_batch_id >= 0 and not self.store.files.exists(self.checkpoint):
            raise RuntimeError(
                f"{self.checkpoint} is missing, so new micro-batches would be taken for replays"
            )
