"""The batch layer: materialized views and the co-comment graph over the full archive.

The layer is built once from the raw files and then maintained incrementally by merging crawled and streamed
comments, deleting withdrawn comments and advancing the one-month retention window, if there is one. Each
update is a single append-only commit that leaves all tables equivalent to a full rebuild.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.functions.times import DAY_SECONDS, trailing_month_bounds
from threadkin.operators import graph, recommend, views
from threadkin.operators.activity import (
    PAIRS_PER_COMMENT,
    build_archived_activity,
    join_posts,
    authored,
    aggregate_members,
    filter_lookback_month,
    filter_valid_timestamps,
)
from threadkin.operators.deltas import (
    compare_comment_counts,
    compute_shared_post_deltas,
)
from threadkin.operators.joins import (
    broadcast_if_small,
    build_key_filter,
    likely_among,
    lookup_join,
    repartition_for_fanout,
)
from threadkin.operators.ranking import latest_per_key, sum_per_key
from threadkin.operators.sampling import assign_posts
from threadkin.sources.archive import (
    get_valid_records,
    read_archive,
    read_submissions,
    get_rejected_records,
)
from threadkin.storage.scratch import materialize
from threadkin.storage.store import HIGH_COMPRESSION_CODEC, Store, Table, Transform

# A streamed comment is *provisional* until a crawl replaces it. This offset sorts its retrieved_on before any crawl's.
_NOT_CRAWLED = -(2**62)

_VIEW_COLUMNS = """
    user_name string, created_ms bigint, url string, subreddit string, title string, body string,
    id string, retrieved_on bigint, year_month string
"""
_OFFER_COLUMNS = """
    user_name string, created_utc bigint, url string, title string, body string, id string, retrieved_on bigint
"""
ADJACENCY_COLUMNS = "user_name string, neighbor string, weight bigint"
_USER_WEIGHT_DESC_ORDER = ("user_name", *graph.WEIGHT_DESC_ORDER)
_ENTRY_COLUMNS = "created_utc bigint, id string, retrieved_on bigint, revision bigint"


def _make_latest_revision_fold(*key: str, value: str) -> Transform:
    """Return a fold that keeps the latest revision per key. A row with a null ``value`` is a tombstone."""
    return lambda df: latest_per_key(df, key, ["revision"]).filter(
        F.col(value).isNotNull()
    )


ACTIVITY = Table(
    "activity",
    """
    id string, retrieved_on bigint, user_name string, created_utc bigint, subreddit string, subreddit_id string,
    body string, score bigint, ups bigint, controversiality bigint, title string, url string, year_month string
    """,
    by_month=True,
)
USER_POSTS = Table(
    "user_posts",
    _VIEW_COLUMNS,
    ("user_name", "created_ms"),
    views.newest_per_user_and_time,
    by_month=True,
)
POST_USERS = Table(
    "post_users", _VIEW_COLUMNS, ("url", "user_name"), views.newest_per_post_and_user
)
POST_DETAILS = Table(
    "post_details",
    "url string, title string, body string, created_ms bigint, id string, retrieved_on bigint",
    ("url",),
    views.newest_per_post,
)
OFFERS = Table("offers", _OFFER_COLUMNS, ("user_name",), recommend.first_comments)
FALLBACK_POOL = Table("fallback_pool", _OFFER_COLUMNS, fold=recommend.fallback_pool)
USER_LISTS = Table(
    "user_lists",
    f"user_name string, position bigint, url string, {_ENTRY_COLUMNS}",
    ("user_name", "position"),
    _make_latest_revision_fold("user_name", "position", value="url"),
)
POST_LISTS = Table(
    "post_lists",
    f"url string, position bigint, user_name string, {_ENTRY_COLUMNS}",
    ("url", "position"),
    _make_latest_revision_fold("url", "position", value="user_name"),
)
MEMBERS = Table(
    "members",
    "url string, user_name string, comments bigint",
    ("url", "user_name"),
    partial(sum_per_key, key=("url", "user_name")),
    also_by="user_name",
)
GRAPH = Table(
    "graph",
    ADJACENCY_COLUMNS,
    _USER_WEIGHT_DESC_ORDER,
    partial(sum_per_key, key=("user_name", "neighbor")),
)
MONTHLY_GRAPH = Table(
    "monthly_graph",
    f"{ADJACENCY_COLUMNS}, year_month string",
    _USER_WEIGHT_DESC_ORDER,
    partial(sum_per_key, key=("year_month", "user_name", "neighbor")),
    by_month=True,
)
STRONGEST_NEIGHBOR = Table(
    "strongest_neighbor",
    f"{ADJACENCY_COLUMNS}, revision bigint",
    ("user_name",),
    _make_latest_revision_fold("user_name", value="neighbor"),
)
# Permanently deleted comment IDs, and tombstones for rows that readers skip until compaction drops them.
WITHDRAWN = Table("withdrawn", "id string")
REMOVED = Table("removed", "id string, retrieved_on bigint")
QUARANTINE = Table("quarantine", "source_file string, reason string, raw_line string")
EDGE_CHANGES = Table(
    "edge_changes",
    "load string, revision bigint, user1 string, user2 string, old_weight bigint, new_weight bigint",
)

# Upsert views keep the latest row per key. Selection views hold subsets of comments so that recommendations
# avoid a full activity scan. List views are mapped to their owner and item columns.
_UPSERT_VIEWS = (USER_POSTS, POST_USERS, POST_DETAILS)
_SELECTION_VIEWS = (OFFERS, FALLBACK_POOL)
_LIST_VIEWS = {USER_LISTS: ("user_name", "url"), POST_LISTS: ("url", "user_name")}
_FULL_ROW_TABLES = (ACTIVITY, *_UPSERT_VIEWS, *_SELECTION_VIEWS)

VIEWS = (*_UPSERT_VIEWS, *_SELECTION_VIEWS, *_LIST_VIEWS)
ALL_TABLES = (ACTIVITY, MEMBERS, GRAPH, STRONGEST_NEIGHBOR, MONTHLY_GRAPH, *VIEWS)

# A table can only be maintained incrementally if its upstream table is also stored.
_UPSTREAM_TABLES = {GRAPH: MEMBERS, STRONGEST_NEIGHBOR: GRAPH, MONTHLY_GRAPH: ACTIVITY}


class BatchLayer:
    """The batch tables at one location. Any subset of ``ALL_TABLES`` may be stored; updates require ``ACTIVITY``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path, HIGH_COMPRESSION_CODEC)

    @property
    def revision(self) -> int:
        """The number of commits that have changed the layer's content."""
        return self.store.notes.get("revision", 0)

    def read(self, table: Table, key_filter: Transform | None = None) -> DataFrame:
        """Read a table, optionally filtered by key. The table must exist in the layer."""
        return self.store.folded(table, self.scan(table, key_filter)).drop("revision")

    def scan(self, table: Table, key_filter: Transform | None = None) -> DataFrame:
        """Read a table like ``read``, but without merging each key's deltas and versions into one row."""
        if table not in self.store:
            raise LookupError(
                f"the batch layer at {self.store.root} has no table {table.name}"
            )
        df = self.store.scan(table, key_filter)
        if REMOVED in self.store and table in _FULL_ROW_TABLES:
            return _join_on_version_key(df, self.store.read(REMOVED), "left_anti")
        return df

    def build(
        self,
        activity: DataFrame,
        tables: Sequence[Table] = ALL_TABLES,
        rejects: DataFrame | None = None,
        as_of: datetime | None = None,
    ) -> "BatchLayer":
        """Overwrite the layer with ``tables``, built from all ``activity`` or the month ending at ``as_of``.

        The activity is computed once and shared by all tables. Previously withdrawn comments remain excluded.
        """
        for table, upstream in _UPSTREAM_TABLES.items():
            if table in tables and upstream not in tables:
                raise ValueError(
                    f"{table.name} can only be stored together with {upstream.name}"
                )
        withdrawn = self.store.read(WITHDRAWN) if WITHDRAWN in self.store else None
        activity = self._not_withdrawn(
            filter_lookback_month(activity, as_of) if as_of else activity
        )
        with self.store.transaction(
            revision=self.revision + 1,
            window=list(trailing_month_bounds(as_of)) if as_of else None,
        ):
            self.store.clear()
            if ACTIVITY in tables:
                self.store.replace(ACTIVITY, activity)
                activity = self.read(ACTIVITY)
            elif len({*tables} & {MEMBERS, *VIEWS}) > 1:
                required_cols = {
                    "created_utc",
                    *(name for table in tables for name in table.schema.names),
                }
                activity = materialize(
                    activity.select(
                        *[name for name in activity.columns if name in required_cols]
                    )
                )
            writers = [
                partial(self._rebuild_view, view, activity)
                for view in VIEWS
                if view in tables
            ]
            if MEMBERS in tables:
                writers.append(partial(self._build_graph, activity, tables))
            if MONTHLY_GRAPH in tables:
                writers.append(
                    lambda: self.store.replace(
                        MONTHLY_GRAPH, build_monthly_adjacency(activity), clustered=True
                    )
                )
            aux_tables = {QUARANTINE: rejects, WITHDRAWN: withdrawn}
            writers += [
                partial(self.store.replace, table, df)
                for table, df in aux_tables.items()
                if df is not None
            ]
            run_concurrently(self.spark, writers)
        return self

    def merge(self, activity: DataFrame, load_id: str, **metadata) -> DataFrame:
        """Merge activity into every table and return the edges changed by all merges with this ``load_id``.

        Rows are matched on ``id`` and ``retrieved_on``, so a load is idempotent and can be completed
        later. A crawled comment replaces its provisional rows. Withdrawn comments are skipped, as are
        comments older than the layer's retention window, if it has one.
        """
        self._take_in(activity, load_id, metadata)
        return self._edge_changes(load_id)

    def advance(self, activity: DataFrame, as_of: datetime) -> DataFrame:
        """Advance the retention window to the month ending at ``as_of`` and return the changed edges.

        Older rows expire, and missing ``activity`` rows within the window are inserted.
        Advancing to the same timestamp again is a no-op.
        """
        window = list(trailing_month_bounds(as_of))
        if window < (self.store.notes.get("window") or window):
            raise ValueError("a layer cannot move back in time; rebuild it instead")
        expired = self.read(ACTIVITY).filter(
            F.col("created_utc").isNull() | (F.col("created_utc") <= window[0])
        )
        load_id = f"until-{window[1]}"
        self._take_in(
            filter_lookback_month(activity, as_of), load_id, {"window": window}, expired
        )
        return self._edge_changes(load_id)

    def withdraw(self, ids: DataFrame) -> DataFrame:
        """Permanently delete the given comments from every table and return the edges whose weight decreased.

        Only entries for the affected users and posts are recomputed. The text is hidden from readers but
        remains in the data files until ``compact``. IDs that were already withdrawn are ignored.
        """
        load_id = f"withdrawal-{self.revision + 1}"
        activity = self.read(ACTIVITY)
        ids = materialize(self._not_withdrawn(ids.select("id").dropna().distinct()))
        if not ids.isEmpty():
            with self.store.transaction(revision=self.revision + 1):
                self.store.append(WITHDRAWN, ids)
                self._change(
                    activity.limit(0),
                    _prepare_deletes(build_key_filter(ids, "id")(activity)),
                    load_id,
                )
        return self._edge_changes(load_id)

    def compact(self) -> None:
        """Apply all deltas and tombstones to their tables so that reads need no extra shuffle."""

        def compact_table(table: Table) -> None:
            if REMOVED in self.store and table in _FULL_ROW_TABLES:
                self.store.replace(table, self.read(table))
            else:
                self.store.compact(table)

        with self.store.transaction():
            run_concurrently(
                self.spark,
                [
                    partial(compact_table, table)
                    for table in ALL_TABLES
                    if table in self.store
                ],
            )
            self.store.clear(REMOVED)

    def lookup(self, users: DataFrame) -> DataFrame:
        """Return the users' posts, all commenters on those posts and the users' edges as one keyed DataFrame."""
        user_filter = build_key_filter(users, "user_name")
        memberships = materialize(self.read(MEMBERS, user_filter))
        user_posts = memberships.selectExpr(
            "'user_posts'", "user_name", "url", "comments"
        )
        post_users = self.read(
            MEMBERS, build_key_filter(memberships, "url")
        ).selectExpr("'post_users'", "*")
        user_edges = self.read(GRAPH, user_filter).selectExpr("'user_edges'", "*")
        return (
            user_posts.union(post_users)
            .union(user_edges)
            .toDF("kind", "lookup_key", "item", "amount")
        )

    def _not_withdrawn(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self.store.read(WITHDRAWN), "id", "left_anti")
            if WITHDRAWN in self.store
            else df
        )

    def _revised(self, df: DataFrame) -> DataFrame:
        return df.withColumn("revision", F.lit(self.revision + 1))

    def _build_graph(self, activity: DataFrame, tables: Sequence[Table]) -> None:
        self.store.replace(MEMBERS, aggregate_members(activity))
        if GRAPH in tables:
            self.store.replace(
                GRAPH, graph.adjacency_of(self.read(MEMBERS)), clustered=True
            )
        if STRONGEST_NEIGHBOR in tables:
            self.store.replace(
                STRONGEST_NEIGHBOR,
                self._revised(graph.get_strongest_neighbor(self.read(GRAPH))),
            )

    def _rebuild_view(self, view: Table, activity: DataFrame) -> None:
        range_partitioned = view in (USER_POSTS, POST_USERS)
        if range_partitioned:
            # Range partitioning for storage also co-locates each key's rows, so the text columns are shuffled once.
            size = self.store.scan(ACTIVITY).count() * PAIRS_PER_COMMENT
            df = view.fold(
                repartition_for_fanout(
                    views.with_created_ms(activity), view.order, size, in_ranges=True
                )
            )
        else:
            df = _build_view_rows(
                view,
                (
                    recommend.prefilter_first_comments(activity)
                    if view is OFFERS
                    else activity
                ),
            )
        self.store.replace(
            view, self._revised(df), clustered=range_partitioned or view in _LIST_VIEWS
        )

    def _take_in(
        self,
        activity: DataFrame,
        load_id: str,
        metadata: dict,
        expired: DataFrame | None = None,
    ) -> None:
        """Determine the rows to insert and delete, and commit the changes together with ``metadata``."""
        if not self.revision:
            raise LookupError(f"no batch layer has been built at {self.store.root}")
        if window := (self.store.notes | metadata).get("window"):
            activity = activity.filter(F.col("created_utc") > window[0])
        incoming = materialize(
            self._not_withdrawn(activity).select(*ACTIVITY.schema.names)
        )
        existing = _prepare_deletes(
            self.read(ACTIVITY, _build_changed_key_filter(incoming, "id"))
        )
        inserts, deletes = incoming, existing.limit(0)
        if not existing.isEmpty():
            inserts = materialize(_find_new_rows(incoming, existing))
            deletes = existing.filter(is_provisional()).join(
                incoming.filter(~is_provisional()), "id", "left_semi"
            )
        if expired is not None:
            deletes = _prepare_deletes(
                _join_on_version_key(
                    self.read(ACTIVITY), deletes.unionByName(expired, True), "left_semi"
                )
            )
        if self.store.notes | metadata != self.store.notes or not (
            inserts.isEmpty() and deletes.isEmpty()
        ):
            with self.store.transaction(revision=self.revision + 1, **metadata):
                self._change(inserts, deletes, load_id)

    def _change(self, inserts: DataFrame, deletes: DataFrame, load_id: str) -> None:
        """Propagate activity inserts and deletes to every table."""
        has_deletes = not deletes.isEmpty()
        deltas = inserts.withColumn("comments", F.lit(1)).unionByName(
            deletes.withColumn("comments", F.lit(-1)), True
        )
        updates = (
            [partial(self._change_graph, deltas, load_id)]
            if MEMBERS in self.store
            else []
        )
        if MONTHLY_GRAPH in self.store:
            updates.append(
                partial(self._change_monthly_graph, deltas, self.read(ACTIVITY))
            )

        self.store.append(ACTIVITY, inserts)
        if has_deletes:
            self.store.append(REMOVED, deletes.select(*REMOVED.schema.names).distinct())
        for view in (view for view in VIEWS if view in self.store):
            if view in _LIST_VIEWS:
                updates.append(partial(self._renumber, view, inserts, deletes))
            elif has_deletes:
                updates.append(partial(self._refill, view, inserts, deletes))
            else:
                updates.append(
                    partial(self.store.append, view, _build_view_rows(view, inserts))
                )
        run_concurrently(self.spark, updates)

    def _change_graph(self, deltas: DataFrame, load_id: str) -> None:
        member_deltas = _aggregate_member_deltas(deltas)
        members = self.read(MEMBERS, _build_changed_key_filter(deltas, "url"))
        if GRAPH not in self.store:
            return self.store.append(MEMBERS, member_deltas)
        edge_deltas = materialize(
            compute_shared_post_deltas(
                materialize(compare_comment_counts(members, member_deltas))
            )
        )
        adjacency_deltas = graph.edges_to_adjacency(edge_deltas)
        user_filter = build_key_filter(adjacency_deltas, "user_name")
        pairs = edge_deltas.selectExpr("user1 AS user_name", "user2 AS neighbor")
        old_adjacency = self.read(
            GRAPH, lambda df: user_filter(likely_among(df, pairs, pairs.columns))
        )
        old_edges = graph.adjacency_to_edges(old_adjacency).withColumnRenamed(
            "weight", "old_weight"
        )
        changelog = edge_deltas.join(old_edges, ["user1", "user2"], "left").fillna(
            {"old_weight": 0}
        )
        changelog = changelog.withColumns(
            {
                "new_weight": F.col("old_weight") + F.col("weight"),
                "load": F.lit(load_id),
            }
        )
        appends = {
            MEMBERS: member_deltas,
            GRAPH: adjacency_deltas,
            EDGE_CHANGES: self._revised(changelog),
        }
        run_concurrently(
            self.spark,
            [partial(self.store.append, table, df) for table, df in appends.items()],
        )
        if STRONGEST_NEIGHBOR in self.store:
            strongest = graph.get_strongest_neighbor(self.read(GRAPH, user_filter))
            self._rewrite(
                STRONGEST_NEIGHBOR,
                self.read(STRONGEST_NEIGHBOR, user_filter),
                strongest,
            )

    def _change_monthly_graph(
        self, deltas: DataFrame, previous_activity: DataFrame
    ) -> None:
        group_cols = ["year_month"]
        members = aggregate_members(
            build_key_filter(deltas, "url")(previous_activity), group_cols
        )
        counts = materialize(
            compare_comment_counts(
                members, _aggregate_member_deltas(deltas, group_cols), group_cols
            )
        )
        self.store.append(
            MONTHLY_GRAPH,
            graph.edges_to_adjacency(compute_shared_post_deltas(counts, group_cols)),
        )

    def _renumber(self, view: Table, inserts: DataFrame, deletes: DataFrame) -> None:
        """Reindex the affected owners' lists in chronological order, starting at the earliest change."""
        owner_col, item_col = _LIST_VIEWS[view]
        changes = filter_valid_timestamps(
            inserts.select(owner_col, "created_utc").union(
                deletes.select(owner_col, "created_utc")
            )
        )
        earliest_changes = materialize(
            changes.groupBy(owner_col).agg(F.min("created_utc").alias("since"))
        )
        owner_filter = build_key_filter(earliest_changes, owner_col)
        # A position is unaffected if all revisions of it and of the preceding positions hold earlier entries.
        start = F.expr(
            "coalesce(min(if(created_utc < since, NULL, position)), max(position) + 1) AS start"
        )
        revisions = lookup_join(
            self.scan(view, owner_filter),
            broadcast_if_small(earliest_changes),
            owner_col,
        )
        offsets = broadcast_if_small(
            materialize(revisions.groupBy(owner_col).agg(start))
        )

        def filter_affected_entries(df: DataFrame) -> DataFrame:
            return lookup_join(owner_filter(df), offsets, owner_col).filter(
                "position >= start"
            )

        old = materialize(self.read(view, filter_affected_entries))
        retained = _join_on_version_key(old, deletes, "left_anti").drop("position")
        new = views.build_list_entries(
            retained.union(inserts.select(*retained.columns)), owner_col, item_col
        )
        new = lookup_join(new, offsets, owner_col, "left").withColumn(
            "position", F.expr("position + zeroifnull(start)")
        )
        self._rewrite(view, old, new.drop("start"))

    def _rewrite(self, table: Table, old: DataFrame, new: DataFrame) -> None:
        """Append only new or changed rows, plus null-valued tombstones for deleted keys."""
        key_cols = list(table.order)
        value_cols = old.drop(*table.order).columns
        joined = new.join(
            old.select(*key_cols, F.struct(*value_cols).alias("old")), key_cols, "full"
        )
        self.store.append(
            table,
            self._revised(
                joined.filter(~F.struct(*value_cols).eqNullSafe(F.col("old")))
            ),
        )

    def _refill(self, view: Table, inserts: DataFrame, deletes: DataFrame) -> None:
        """Append new rows to a view and backfill deleted rows from the remaining activity."""
        if (
            view is FALLBACK_POOL
            and not _join_on_version_key(
                self.store.scan(view), deletes, "left_semi"
            ).isEmpty()
        ):
            return self._rebuild_view(view, self.read(ACTIVITY))
        self.store.append(view, _build_view_rows(view, inserts))
        if view.order:
            key_filter = build_key_filter(deletes, view.order[0])
            columns = view.schema.names
            prefilter = partial(
                likely_among, wanted=views.with_created_ms(deletes), columns=view.order
            )
            expected = _build_view_rows(
                view,
                self.read(
                    ACTIVITY,
                    lambda df: key_filter(prefilter(views.with_created_ms(df))),
                ),
            )
            existing = self.scan(view, lambda df: key_filter(prefilter(df)))
            self.store.append(
                view, expected.select(*columns).exceptAll(existing.select(*columns))
            )

    def _edge_changes(self, load_id: str) -> DataFrame:
        by_edge = (
            self.store.read(EDGE_CHANGES)
            .filter(F.col("load") == load_id)
            .groupBy("user1", "user2")
        )
        first = F.min_by("old_weight", "revision")
        last = F.max_by("new_weight", "revision")
        return by_edge.agg(first.alias("old_weight"), last.alias("new_weight")).filter(
            "old_weight != new_weight"
        )


def provisional_retrieved_on(epoch_seconds_col: str) -> Column:
    """Derive a placeholder ``retrieved_on`` from the stream time of a comment that has not been crawled yet."""
    return F.col(epoch_seconds_col) + _NOT_CRAWLED


def is_provisional() -> Column:
    """Return a predicate matching stored rows that came from the stream."""
    return F.coalesce(F.col("retrieved_on") < _NOT_CRAWLED // 2, F.lit(False))


def build_from_archive(
    spark: SparkSession,
    archive_path: str,
    submissions_path: str,
    output_path: str,
    random_posts: bool = False,
    as_of: datetime | None = None,
) -> BatchLayer:
    """Rebuild all batch tables from raw monthly files, writing rejected lines to a quarantine table.

    With ``random_posts``, each comment is assigned a sampled submission instead of the one it references.
    With ``as_of``, the layer holds only the month ending at that time.
    """
    decoded = materialize(read_archive(spark, archive_path))
    comments = authored(get_valid_records(decoded))
    submissions = read_submissions(spark, submissions_path)
    activity = (
        assign_posts(comments, submissions)
        if random_posts
        else join_posts(comments, submissions)
    )
    return BatchLayer(spark, output_path).build(
        activity, rejects=get_rejected_records(decoded), as_of=as_of
    )


def merge_crawl_day(
    layer: BatchLayer, comments: DataFrame, submissions: DataFrame, day: int
) -> DataFrame:
    """Merge the comments crawled on ``day`` (days since the Unix epoch), regardless of creation time."""
    crawled = comments.filter(
        F.col("retrieved_on").between(day * DAY_SECONDS, (day + 1) * DAY_SECONDS - 1)
    )
    return layer.merge(build_archived_activity(crawled, submissions), f"day-{day}")


def build_monthly_adjacency(activity: DataFrame) -> DataFrame:
    """Build a separate adjacency list for each month, with every edge in both directions."""
    group_cols = ["year_month"]
    return graph.adjacency_of(
        materialize(aggregate_members(activity, group_cols)), by=group_cols
    )


def _build_view_rows(view: Table, activity: DataFrame) -> DataFrame:
    if view in _LIST_VIEWS:
        return views.build_list_entries(activity, *_LIST_VIEWS[view])
    return view.fold(
        views.with_created_ms(activity) if view in _UPSERT_VIEWS else activity
    )


def _build_changed_key_filter(changes: DataFrame, key_col: str) -> Transform:
    """Build a filter on changed string keys. Other rows are not shuffled, even with too many keys to broadcast."""
    keys = changes.select(F.col(key_col).cast("string"))
    exact_filter = build_key_filter(keys, key_col)
    return lambda df: exact_filter(likely_among(df, keys, [key_col]))


def _prepare_deletes(activity: DataFrame) -> DataFrame:
    """Materialize the columns needed to delete stored rows."""
    return materialize(
        activity.select(
            "id", "retrieved_on", "year_month", "url", "user_name", "created_utc"
        )
    )


def _join_on_version_key(
    left: DataFrame, right: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join on ``id`` and ``retrieved_on``, using null-safe equality for the latter."""
    right = right.selectExpr(
        "id AS other_id", "retrieved_on AS other_crawl", *extra_cols
    )
    joined = left.join(
        right, F.expr("id = other_id AND retrieved_on <=> other_crawl"), how
    )
    return joined.select(*left.columns, *extra_cols)


def _find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows not yet stored, counting each exact duplicate and skipping streamed rows already crawled."""
    streamed = incoming.filter(is_provisional()).join(
        existing.filter(~is_provisional()), "id", "left_anti"
    )
    candidates = incoming.filter(~is_provisional()).unionByName(streamed)
    existing_counts = existing.groupBy("id", "retrieved_on").count()
    row_num = F.row_number().over(
        Window.partitionBy("id", "retrieved_on").orderBy("url", "user_name")
    )
    matched = _join_on_version_key(candidates, existing_counts, "inner", "count")
    new_copies = matched.withColumn("copy_no", row_num).filter("copy_no > count")
    return _join_on_version_key(candidates, existing_counts, "left_anti").union(
        new_copies.select(*candidates.columns)
    )


def _aggregate_member_deltas(
    deltas: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    key_cols = [*group_cols, "url", "user_name"]
    return sum_per_key(deltas.select(*key_cols, "comments"), key_cols)
