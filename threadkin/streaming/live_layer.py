"""The live layer: views and graph deltas for comments newer than the batch layer."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadkin.functions.times import month_from_epoch
from threadkin.operators.graph import edges_to_adjacency
from threadkin.operators.joins import KeyFilter
from threadkin.operators.ranking import sum_per_key
from threadkin.plans.batch_layer import MEMBERS, BatchLayer, provisional_retrieved_on
from threadkin.sinks.serving import Destination
from threadkin.sources.topic import decode_records, read_topic_stream
from threadkin.streaming import alerts, edges, monitoring, sessions, views
from threadkin.streaming.cache import LIVE_CACHE, export_changes
from threadkin.streaming.job import DEFAULT_INTERVAL, MicroBatch, Step, StreamJob

# "distinct" counts newly shared posts, the same unit as the batch graph. The other two count comments,
# so edge weights grow quickly for highly active users.
WEIGHTING_STEPS = {
    "distinct": edges.add_shared_posts,
    "activity": edges.add_activity_weights,
    "both_layers": edges.add_both_layer_weights,
}

# Optional tables that the layer can maintain. Each factory builds a step for a given layer.
OPTIONAL_STEP_FACTORIES: dict[str, Callable[["LiveLayer"], Step]] = {
    "user_posts": lambda live: views.upsert_user_posts,
    "post_users": lambda live: views.upsert_post_users,
    "lists": lambda live: views.extend_lists,
    "slot_figures": lambda live: monitoring.count_slot_figures,
    "trending": lambda live: monitoring.rank_trending_posts,
    "frequent_items": lambda live: monitoring.count_frequent_items,
    "sessions": lambda live: sessions.update_sessions,
    "running_totals": lambda live: edges.update_running_totals,
    "edge_log": lambda live: partial(edges.log_edge_sources, live.history),
    "alerts": lambda live: partial(
        alerts.alert_followers,
        live.history,
        alerts.materialize_followers(live.batch.read(MEMBERS)),
    ),
}
LOOKUP_VIEWS = ("user_posts", "post_users")


class LiveLayer(StreamJob):
    """Streaming job that complements one batch layer. It always maintains the activity and title tables.

    Each rollover starts a new *generation* in its own directory. The batch layer's commit records the
    current generation, so every comment belongs to exactly one layer.
    """

    def __init__(
        self,
        batch: BatchLayer,
        location: str,
        weighting: str | None = "distinct",
        extras: Sequence[str] = (),
        cache: Destination | None = None,
    ):
        """Configure the steps. ``weighting=None`` disables the live graph; ``cache`` receives each micro-batch's changes."""
        if cache and not weighting:
            raise ValueError("a cache needs the live graph")
        if weighting is not None and weighting not in WEIGHTING_STEPS:
            raise ValueError(
                f"unknown weighting {weighting!r}; choose from {', '.join(WEIGHTING_STEPS)}"
            )
        self.batch = batch
        self.history = partial(batch.read, MEMBERS)
        self._history_revision = batch.revision
        self._location = location.rstrip("/")
        self._weighting = weighting
        self._extras = extras
        self._cache = cache
        self._handover = batch.store.notes.get("live", {})
        self.generation = self._handover.get("generation", 0)

        steps = [
            self._check_still_current,
            views.quarantine_rejected,
            views.log_activity,
            views.upsert_titles,
        ]
        steps.append(
            partial(WEIGHTING_STEPS[weighting], self.history)
            if weighting
            else edges.log_members
        )
        steps += [
            OPTIONAL_STEP_FACTORIES[name](self)
            for name in dict.fromkeys([*extras, "lists"] if cache else extras)
        ]
        if cache:
            steps.append(partial(export_changes, cache))
        super().__init__(batch.spark, self._folder(self.generation), steps)

    @property
    def last_batch_id(self) -> int:
        """The id of the last committed micro-batch. Ids keep increasing across generations."""
        return max(super().last_batch_id, self._handover.get("batch_id", -1))

    @property
    def complements_batch_graph(self) -> bool:
        """Whether the live weights can be added directly to the batch layer's current weights.

        Shared posts that were new relative to an older batch revision may since have been merged or retracted.
        """
        metadata = self.store.notes
        if metadata.get("weighting", "distinct") == "distinct":
            return (
                metadata.get("first_revision", self.batch.revision)
                == self.batch.revision
            )
        return metadata["weighting"] is not None

    def adjacency(self, user_filter: KeyFilter | None = None) -> DataFrame:
        """Return the live edge weights in both directions, optionally restricted by ``user_filter``."""
        if user_filter is None:
            return sum_per_key(
                edges_to_adjacency(self.store.scan(edges.GRAPH)),
                ["user_name", "neighbor"],
            )
        forward, backward = (
            self.store.scan(edges.GRAPH, user_filter.on(endpoint))
            for endpoint in ("user1", "user2")
        )
        directed_edges = forward.union(
            backward.select("user2", "user1", "weight")
        ).toDF("user_name", "neighbor", "weight")
        return sum_per_key(directed_edges, ["user_name", "neighbor"])

    def members_of_both_layers(self, key_filter: KeyFilter) -> DataFrame:
        """Return post-user pairs from both layers, filtered by post or by user. May contain duplicates."""
        member_key = ["url", "user_name"]
        return (
            self.history(key_filter)
            .select(*member_key)
            .union(self.store.read(edges.MEMBERS, key_filter).select(*member_key))
        )

    def user_totals(self) -> DataFrame:
        """Return each live author's ``comments``, distinct ``posts`` and total ``live_weight`` across their edges."""
        activity_by_user = self.store.read(views.ACTIVITY).groupBy("user_name")
        deltas_by_user = edges_to_adjacency(self.store.scan(edges.GRAPH)).groupBy(
            "user_name"
        )
        return (
            activity_by_user.agg(
                F.count("*").alias("comments"), F.count_distinct("url").alias("posts")
            )
            .join(
                deltas_by_user.agg(F.sum("weight").alias("live_weight")),
                "user_name",
                "left",
            )
            .fillna({"live_weight": 0})
        )

    def roll_over(self) -> "LiveLayer":
        """Merge this generation into the batch layer and return the next, empty one. Stop the stream first.

        Weights are recomputed against the current batch layer, so they are exact regardless of the
        weighting. The merged comments are provisional until crawled records with the same ids replace them.
        The merge is a single atomic commit, so an interrupted rollover is safe to retry.
        """
        self.store.reload()
        archive_records = self.store.read(views.ACTIVITY).withColumns(
            {
                "id": F.coalesce("id", F.concat(F.lit("arrival-"), "arrival_no")),
                "retrieved_on": provisional_retrieved_on("slot"),
                "year_month": month_from_epoch("slot"),
                **dict.fromkeys(
                    ("score", "controversiality"), F.lit(None).cast("bigint")
                ),
            }
        )
        has_checkpoint = self.store.files.exists(self.checkpoint)
        rollover_metadata = {
            "generation": self.generation + 1,
            "batch_id": self.last_batch_id,
            "resume_from": (
                self.generation if has_checkpoint else self._handover.get("resume_from")
            ),
        }
        if self.batch.store.notes.get("live", {}) == self._handover:
            self.batch.merge(
                archive_records, f"live-{self.generation}", live=rollover_metadata
            )
        next_layer = LiveLayer(
            self.batch, self._location, self._weighting, self._extras, self._cache
        )
        if self._cache and next_layer.store.version == 0:
            self._cache.synchronize(
                {LIVE_CACHE: self.spark.createDataFrame([], LIVE_CACHE.columns)}
            )
        return next_layer

    def _check_still_current(self, batch: MicroBatch) -> None:
        """Fail a micro-batch that would write to a stale generation or mix two weightings."""
        if (
            BatchLayer(self.spark, self.batch.store.root).store.notes.get("live", {})
            != self._handover
        ):
            raise RuntimeError("this live layer has been rolled over; restart the job")
        initial_weighting = batch.notes.setdefault("weighting", self._weighting)
        if initial_weighting != self._weighting:
            raise ValueError(
                f"this live layer is weighted by {initial_weighting!r}; roll it over before changing that"
            )
        batch.notes.setdefault("first_revision", self._history_revision)

    def _prepare_checkpoint(self) -> None:
        """Initialize a new generation's checkpoint so it resumes from the previous generation's offsets."""
        resume_from = self._handover.get("resume_from")
        if (
            resume_from is not None
            and self.store.version == 0
            and not self.store.files.exists(self.checkpoint)
        ):
            previous_job = StreamJob(self.spark, self._folder(resume_from), [])
            if previous_job.last_batch_id > self.last_batch_id:
                raise RuntimeError(
                    f"{previous_job.store.root} took in comments during its rollover"
                )
            self.store.files.publish_copy(previous_job.checkpoint, self.checkpoint)
        super()._prepare_checkpoint()

    def _folder(self, generation: int) -> str:
        return f"{self._location}/generation-{generation}"


def start_live_graph(
    spark: SparkSession,
    source: str,
    batch_layer: str,
    output: str,
    weighting: str = "distinct",
    interval: str | None = DEFAULT_INTERVAL,
    extras: Sequence[str] = LOOKUP_VIEWS,
    cache: Destination | None = None,
    **source_options: str,
) -> StreamingQuery:
    """Start a streaming query that consumes raw messages and updates the live layer at ``output``.

    Without an ``interval``, the job stops after processing all available input.
    """
    live = LiveLayer(BatchLayer(spark, batch_layer), output, weighting, extras, cache)
    return live.start(
        decode_records(read_topic_stream(spark, source, **source_options)), interval
    )
