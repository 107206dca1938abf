"""Tests for atomic commits, upserts, monthly partition overwrites and the checkpoint directory."""

from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import to_multiset, get_parquet_mtimes, get_executed_plan
from threadkin.operators.ranking import sum_per_key
from threadkin.storage.scratch import materialize, get_checkpoint_dir
from threadkin.storage.store import Store, Table

COUNTS = Table(
    "counts", "name string, amount bigint", fold=partial(sum_per_key, key=["name"])
)
MONTHLY = Table("monthly", "name string, year_month string", by_month=True)


@pytest.fixture
def open_store(spark, tmp_path):
    return partial(Store, spark, str(tmp_path))


def rows(spark, table, values):
    return spark.sql(f"VALUES {values}").toDF(*table.schema.names)


def test_increments_are_summed_and_compaction_preserves_totals(spark, open_store):
    store = open_store()
    assert to_multiset(store.read(COUNTS)) == {}
    for values in ("('a', 1), ('b', 2)", "('a', -1), ('b', 3), ('c', 4)"):
        with store.transaction():
            store.append(COUNTS, rows(spark, COUNTS, values))
    assert to_multiset(open_store().read(COUNTS)) == to_multiset([("b", 5), ("c", 4)])

    with store.transaction():
        store.compact(COUNTS)
    compacted = open_store().scan(COUNTS)
    unused = store.unused_folders()
    assert to_multiset(compacted) == to_multiset([("b", 5), ("c", 4)])
    assert len(unused) == 2 and not any(
        folder[-32:] in path for folder in unused for path in compacted.inputFiles()
    )


def test_compacting_recent_appends_leaves_older_files_in_use(spark, open_store):
    store = open_store()
    initial_files = store.save(COUNTS, rows(spark, COUNTS, "('a', 1)")).inputFiles()
    with store.transaction():
        for values in ("('a', -1), ('b', 1)", "('b', 1)"):
            store.append(COUNTS, rows(spark, COUNTS, values))
        store.compact_recent(COUNTS, 2)

    stored = open_store().read(COUNTS)
    assert to_multiset(stored) == to_multiset([("b", 2)])
    assert (
        set(initial_files) < set(stored.inputFiles())
        and len(store.unused_folders()) == 2
    )


def test_uncommitted_and_rolled_back_writes_are_not_visible(spark, open_store):
    store = open_store()
    store.save(COUNTS, rows(spark, COUNTS, "('a', 1)"))
    with pytest.raises(InterruptedError), store.transaction(step=2):
        store.append(COUNTS, rows(spark, COUNTS, "('a', 5)"))
        assert to_multiset(open_store().read(COUNTS)) == to_multiset([("a", 1)])
        raise InterruptedError
    for reader in (store, open_store()):
        assert (to_multiset(reader.read(COUNTS)), reader.notes) == (
            to_multiset([("a", 1)]),
            {},
        )


def test_conflicting_commit_is_rejected(spark, open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.save(COUNTS, rows(spark, COUNTS, "('a', 1)"))
    with pytest.raises(FileExistsError):
        second_writer.save(COUNTS, rows(spark, COUNTS, "('b', 1)"))
    assert to_multiset(open_store().read(COUNTS)) == to_multiset([("a", 1)])


def test_replace_from_month_keeps_earlier_partitions_and_drops_stale_ones(
    spark, open_store, tmp_path
):
    store = open_store()
    store.save(
        MONTHLY,
        rows(
            spark, MONTHLY, "('old', '2014_12'), ('old', '2015_01'), ('old', '2015_02')"
        ),
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    for month, values in (
        ("2015_01", "('new', '2015_01')"),
        ("2015_03", "('newer', '2015_03')"),
    ):
        with store.transaction():
            store.replace(MONTHLY, rows(spark, MONTHLY, values), from_month=month)

    stored = open_store().read(MONTHLY)
    assert to_multiset(stored) == to_multiset(
        [("old", "2014_12"), ("new", "2015_01"), ("newer", "2015_03")]
    )
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    plan = get_executed_plan(stored.filter("year_month = '2015_01'"))
    assert (
        "DataFilters: []" in plan
        and "year_month" in plan.partition("PartitionFilters")[2].partition("Pushed")[0]
    )


def test_materialize_uses_session_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
