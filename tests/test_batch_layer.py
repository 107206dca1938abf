"""Test that incremental updates to the stored layers match a full rebuild and can be retried after a failure."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_parquet_mtimes
from threadkin.functions.times import trailing_month_bounds
from threadkin.operators.activity import get_deleted_ids
from threadkin.plans import batch_layer as tables
from threadkin.plans import ingest
from threadkin.plans.batch_layer import BatchLayer
from threadkin.plans.daily_cycle import run_daily_cycle, summarize_users
from threadkin.plans.monthly_views import MonthlyViews
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store
from threadkin.streaming.live_layer import LiveLayer
from threadkin.streaming.replay import FeedReplayer

LATER_CRAWLS_FILTER = "retrieved_on >= 1447632000"


@pytest.fixture(scope="module")
def site(spark, awkward_dir):
    return SiteDataset(spark, awkward_dir)


def assert_same_tables(layer, rebuilt):
    for table in tables.ALL_TABLES:
        assert to_multiset(layer.read(table)) == to_multiset(
            rebuilt.read(table)
        ), table.name


def test_merge_is_idempotent_and_matches_rebuild_after_failed_commit(
    site, failing_commit
):
    layer = site.batch_layer(
        tables.ALL_TABLES, site.history.filter(f"NOT {LATER_CRAWLS_FILTER}")
    )
    increment_df = site.history.filter(LATER_CRAWLS_FILTER)
    with failing_commit():
        layer.merge(increment_df, "day")

    layer = BatchLayer(site.spark, layer.store.root)
    changes = to_multiset(layer.merge(increment_df, "day"))
    mtimes = get_parquet_mtimes(layer.store.root)

    assert (
        changes
        and to_multiset(layer.merge(increment_df, "day")) == changes
        and get_parquet_mtimes(layer.store.root) == mtimes
    )
    assert_same_tables(layer, site.batch_layer(tables.ALL_TABLES))


def test_withdraw_matches_rebuild_without_deleted_comments(site):
    layer = site.batch_layer(tables.ALL_TABLES)
    deleted_ids_df = get_deleted_ids(site.comments)
    initial_files = set(layer.read(tables.ACTIVITY).inputFiles())

    assert layer.withdraw(deleted_ids_df).filter("new_weight = 0").count() > 0
    version = layer.store.version
    assert (
        layer.withdraw(deleted_ids_df).count() == 0 and layer.store.version == version
    )

    rebuilt = site.batch_layer(
        tables.ALL_TABLES, site.history.join(deleted_ids_df, "id", "left_anti")
    )
    assert_same_tables(layer, rebuilt)
    assert initial_files <= set(layer.read(tables.ACTIVITY).inputFiles())

    layer.compact()
    assert layer.merge(site.history, "older crawls").isEmpty()
    assert_same_tables(layer, rebuilt)
    assert layer.store.scan(tables.ACTIVITY).join(deleted_ids_df, "id").isEmpty()
    assert (
        layer.build(site.history, [tables.ACTIVITY])
        .read(tables.ACTIVITY)
        .join(deleted_ids_df, "id")
        .isEmpty()
    )


def test_daily_cycle_matches_rebuild_after_backfilling_partial_crawl(site):
    crawl_df = materialize(site.history.filter(LATER_CRAWLS_FILTER))
    feed_df = site.history.withColumnRenamed("user_name", "author").withColumns(
        {
            "arrival_no": F.col("retrieved_on"),
            "arrived_at": F.timestamp_seconds("retrieved_on"),
        }
    )
    replayer = FeedReplayer(
        feed_df.withColumn("created_utc", F.col("created_utc").cast("string"))
    )
    replayer.deliver(F.lit(True))
    live_layer = LiveLayer(
        site.batch_layer(
            tables.ALL_TABLES, site.history.filter(f"NOT {LATER_CRAWLS_FILTER}")
        ),
        site.output("live"),
    )

    live_layer = run_daily_cycle(
        live_layer,
        replayer.stream,
        crawl_df.filter("hash(id) % 3 != 0").distinct(),
        day=1,
    )
    assert not summarize_users(live_layer.batch).filter("provisional > 0").isEmpty()
    live_layer = run_daily_cycle(live_layer, replayer.stream, crawl_df, day=1)
    assert_same_tables(live_layer.batch, site.batch_layer(tables.ALL_TABLES))


def test_advance_is_idempotent_and_matches_rebuild_after_failed_commit(
    site, failing_commit
):
    def build_layer(as_of):
        return BatchLayer(site.spark, site.output("month")).build(
            site.history, as_of=as_of
        )

    layer = build_layer(datetime(2015, 11, 20))
    new_as_of = datetime(2015, 12, 5)
    with failing_commit():
        layer.advance(site.history, new_as_of)
    changes = layer.advance(site.history, new_as_of).collect()
    version = layer.store.version

    assert any(row.new_weight == 0 for row in changes) and any(
        row.old_weight == 0 for row in changes
    )
    assert (
        to_multiset(layer.advance(site.history, new_as_of)) == to_multiset(changes)
        and layer.store.version == version
    )
    assert_same_tables(layer, build_layer(new_as_of))
    with pytest.raises(ValueError, match="back in time"):
        layer.advance(site.history, datetime(2015, 12, 4))


def test_graph_files_are_sorted_by_user_and_descending_weight(site):
    layer = site.batch_layer([tables.MEMBERS, tables.GRAPH])
    for path in get_parquet_mtimes(f"{layer.store.root}/graph"):
        sort_keys = [
            (row["user_name"], -row["weight"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_merging_existing_rows_creates_no_duplicates(site):
    views = [tables.USER_POSTS, tables.POST_USERS, tables.POST_DETAILS]
    layer = site.batch_layer([tables.ACTIVITY, *views])
    before = [to_multiset(layer.read(view)) for view in views]
    layer.merge(site.history, "again")
    assert [to_multiset(layer.read(view)) for view in views] == before


def test_missing_tables_raise_errors(site):
    with pytest.raises(ValueError, match="members"):
        site.batch_layer([tables.GRAPH])
    empty_layer = BatchLayer(site.spark, site.output("nothing"))
    with pytest.raises(LookupError, match="graph"):
        empty_layer.read(tables.GRAPH)
    with pytest.raises(LookupError, match="built"):
        empty_layer.merge(site.history, "day")


def test_refresh_is_atomic_and_idempotent(site, failing_commit):
    views = MonthlyViews(site.spark, site.output("monthly")).refresh(
        site.history.filter(f"NOT {LATER_CRAWLS_FILTER}")
    )
    sizes_before = views.sizes().collect()
    with failing_commit():
        views.refresh(site.history, "2015_12")
    assert to_multiset(
        MonthlyViews(site.spark, views.store.root).sizes()
    ) == to_multiset(sizes_before)

    sizes_after = views.refresh(site.history, "2015_12").sizes().collect()
    assert (
        to_multiset(row for row in sizes_after if row.year_month < "2015_12")
        == to_multiset(sizes_before)
        != to_multiset(sizes_after)
    )
    assert to_multiset(views.refresh(site.history, "2015_12").sizes()) == to_multiset(
        sizes_after
    )


@pytest.mark.parametrize(
    "month", ["2015-12", "2015_9", "2015_13", "15_12", "2015_12\n", ""]
)
def test_refresh_rejects_invalid_month_format(site, month):
    with pytest.raises(ValueError, match="YYYY_MM"):
        MonthlyViews(site.spark, site.output("monthly")).refresh(site.history, month)


def test_upsert_versions_is_order_independent_and_idempotent(site):
    def upsert_batches(*batch_filters):
        store = Store(site.spark, site.output("versions"))
        for condition in batch_filters:
            ingest.upsert_versions(store, site.comments.filter(condition))
        return to_multiset(store.read(ingest.CURRENT_COMMENTS))

    assert upsert_batches(
        "score <=> 99", "retrieved_on % 2 = 0", "true", "true"
    ) == upsert_batches("true")


@pytest.mark.parametrize(
    "end, start", [((2016, 3, 31, 5), (2016, 2, 29, 5)), ((2016, 1, 1), (2015, 12, 1))]
)
def test_trailing_month_bounds_span_one_calendar_month(end, start):
    assert trailing_month_bounds(datetime(*end)) == tuple(
        datetime(*date_parts, tzinfo=timezone.utc).timestamp()
        for date_parts in (start, end)
    )
