"""The site's source tables in a data directory, and the derived DataFrames shared by most queries."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from threadkin.operators.activity import (
    build_archived_activity,
    authored,
    build_live_activity,
    aggregate_members,
    build_comment_partitioner,
    aggregate_thread_members,
)
from threadkin.operators.joins import SkewAwarePartitioner, repartition_for_fanout
from threadkin.operators.ranking import first_per_key
from threadkin.plans.batch_layer import MEMBERS, BatchLayer
from threadkin.sources import schemas
from threadkin.sources.archive import read_submissions
from threadkin.storage.scratch import materialize, make_scratch_path
from threadkin.storage.store import Store, Table
from threadkin.streaming.job import HistoryReader, Step, StreamJob
from threadkin.streaming.live_layer import LiveLayer
from threadkin.streaming.replay import FeedReplayer

_LOADED_COMMENT_SCHEMA = StructType(
    [*schemas.COMMENT, StructField("source_file", StringType())]
)
_REQUIRED_FEED_COLUMNS = (
    "arrival_no",
    "arrived_at",
    "id",
    "author",
    "created_utc",
    "url",
)


class SiteDataset:
    """Reads ``<data_dir>/<table>.parquet`` with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def location(self, table_name: str) -> str:
        """Return the Parquet path of a source table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def output(self, label: str) -> str:
        """Return a new scratch path for job output."""
        return make_scratch_path(self.spark, label)

    @cached_property
    def comments(self) -> DataFrame:
        """Archived comments, one row per crawl of a comment."""
        return self._read("archive_comments", _LOADED_COMMENT_SCHEMA)

    @cached_property
    def submissions(self) -> DataFrame:
        """The submissions (posts) table."""
        return read_submissions(self.spark, self.location("submissions"))

    @cached_property
    def feed(self) -> DataFrame:
        """The decoded comment feed, with arrival sequence numbers and timestamps."""
        return self._read("live_comments", schemas.FEED_COMMENT_SCHEMA)

    @cached_property
    def topic(self) -> DataFrame:
        """Raw records from the comment topic."""
        return self._read("topic_messages", schemas.TOPIC_RECORD_SCHEMA)

    @cached_property
    def requests(self) -> DataFrame:
        """Requests for the recommendation page."""
        return self._read("page_requests", schemas.PAGE_REQUEST_SCHEMA)

    @cached_property
    def focus_users(self) -> DataFrame:
        """Users selected for analysis."""
        return self._read("focus_users", "user_name string")

    @cached_property
    def authored(self) -> DataFrame:
        """Archived comments, excluding those with a null or deleted author."""
        return authored(self.comments)

    @cached_property
    def threads(self) -> SkewAwarePartitioner:
        """The skew-aware partitioner for joining archived comments to their posts."""
        return build_comment_partitioner(self.comments, "link_id")

    @cached_property
    def history(self) -> DataFrame:
        """Comment activity from the archive."""
        return build_archived_activity(self.comments, self.submissions, self.threads)

    @cached_property
    def live(self) -> DataFrame:
        """Comment activity from the live feed."""
        return build_live_activity(self.feed)

    @cached_property
    def members(self) -> DataFrame:
        """Materialized post members from the archive, one row per post and commenter."""
        return materialize(self.members_by())

    @cached_property
    def stored_members(self) -> HistoryReader:
        """A reader for the batch layer's members table, used by streaming steps for lookups by key."""
        return partial(self.batch_layer([MEMBERS]).read, MEMBERS)

    @cached_property
    def all_members(self) -> DataFrame:
        """The materialized, deduplicated union of post members from the archive and the feed."""
        key_cols = ["url", "user_name"]
        post_user_pairs = (
            self.members_by()
            .select(*key_cols)
            .union(self.live.select(*key_cols).distinct())
        )
        return materialize(self.threads.regroup(post_user_pairs, key_cols).distinct())

    def members_by(self, *group_cols: str) -> DataFrame:
        """Aggregate the archive's post members within each group defined by ``group_cols``."""
        return aggregate_thread_members(
            self.authored, self.submissions, group_cols, self.threads
        )

    def members_without_repeats(self, *group_cols: str) -> DataFrame:
        """Like ``members_by``, but materialized and with ``comments`` counting distinct IDs instead of rows."""
        # Deduplication and aggregation share one shuffle, which also keeps their hash tables out of the join tasks.
        key_cols = [*group_cols, "url", "user_name"]
        comments = repartition_for_fanout(
            self.history.select(*key_cols, "id"), key_cols, self.comments.count()
        )
        return materialize(
            aggregate_members(
                first_per_key(comments, comments.columns, ["id"]), group_cols
            )
        )

    def saved(self, table: Table, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Write ``df`` to a new scratch table and read it back."""
        return Store(self.spark, self.output(table.name)).save(table, df, clustered)

    def batch_layer(
        self, tables: Sequence[Table], activity: DataFrame | None = None
    ) -> BatchLayer:
        """Build the given batch tables from ``activity``, which defaults to the full archive."""
        layer = BatchLayer(self.spark, self.output("batch"))
        return layer.build(self.history if activity is None else activity, tables)

    def both_layers(self, tables: Sequence[Table], weighting: str | None) -> LiveLayer:
        """Build a batch layer and a live layer on top of it, processing the full feed as one micro-batch."""
        live_layer = LiveLayer(self.batch_layer(tables), self.output("live"), weighting)
        live_layer.process(self.feed, batch_id=0)
        return live_layer

    def narrow_feed(self, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Select the feed columns required by every streaming job, plus ``extra_cols``."""
        return self.feed.select(
            *[
                name
                for name in self.feed.columns
                if name in (*_REQUIRED_FEED_COLUMNS, *extra_cols)
            ]
        )

    def streamed(
        self, step: Step, order_col: str, extra_cols: Sequence[str] = ()
    ) -> StreamJob:
        """Replay the full feed, ordered by ``order_col``, through a single-step streaming job."""
        return FeedReplayer(self.narrow_feed(extra_cols)).run(
            StreamJob(self.spark, self.output("stream"), [step]), order_col
        )

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table_name))
