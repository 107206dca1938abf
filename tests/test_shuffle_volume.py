"""Tests for shuffle volume and per-task data size in the expensive jobs. All names and text are synthetic."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_parquet_mtimes, group_ranked_rows, run_sql
from threadkin.learning import best_products, factors, links
from threadkin.operators import deltas, graph, neighbors, recommend
from threadkin.plans import batch_layer
from threadkin.plans.daily_cycle import summarize_users
from threadkin.plans.monthly_views import MonthlyViews
from threadkin.queries.catalog import build_catalog
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store
from threadkin.streaming import page_requests
from threadkin.streaming.edges import GRAPH, add_history_weights
from threadkin.streaming.job import StreamJob

# Number of user pairs that share a post in the ``circles`` fixture.
PAIRS = 4 * 200 * 199 // 2


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def circles(session):
    """Return memberships for four posts with 200 users each and one comment per user."""
    return materialize(
        session.range(800).selectExpr(
            "string(id % 4) url", "md5(string(id)) user_name", "1L comments"
        )
    )


def sum_shuffle_writes(tasks, unit: str = "Records") -> int:
    return sum(
        task["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in tasks
    )


def incompressible_text_sql(seed: str) -> str:
    """Return a SQL expression for a 1,024-character string that shuffle compression cannot shrink."""
    return f"array_join(transform(sequence(1, 8), n -> sha2(concat({seed}, ':', n), 512)), '')"


def activity(
    session,
    start_id: int,
    num_rows: int,
    user_sql: str,
    url_sql: str,
    body_sql: str = "''",
):
    """Generate comments from SQL expressions over ``n``, which is also each comment's ID and timestamp."""
    column_exprs = {
        "id": "n",
        "created_utc": "n",
        "user_name": user_sql,
        "url": url_sql,
        "body": body_sql,
        "year_month": "'2015_01'",
    }
    schema = batch_layer.ACTIVITY.schema
    columns = [
        F.expr(column_exprs.get(field.name, "1")).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return materialize(
        session.range(start_id, start_id + num_rows).toDF("n").select(*columns)
    )


def test_users_are_not_shuffled_to_every_post_block(
    session, finished_tasks, tmp_path, monkeypatch
):
    session.conf.set("spark.threadkin.tileRows", 10)
    monkeypatch.setattr(best_products, "_MAX_BOXES", 80)
    # Integer components produce many tied scores and a few zero vectors.
    user_vectors, post_vectors = (
        np.random.default_rng(0).integers(-2, 3, (2, 2000, 4)).astype(float)
    )
    store = Store(session, str(tmp_path / "model"))
    with store.transaction(training={"rank": 4}):
        for table, vectors in (
            (factors.USER_VECTORS, user_vectors),
            (factors.POST_VECTORS, post_vectors),
        ):
            rows = [
                (f"{index:04d}", vector.tolist(), 0)
                for index, vector in enumerate(vectors)
            ]
            store.replace(table, session.createDataFrame(rows, table.schema))
    ranked_posts = np.argsort(-(user_vectors @ post_vectors.T), axis=1, kind="stable")
    seen_df = session.createDataFrame(
        [(f"{row[0]:04d}", f"{index:04d}") for index, row in enumerate(ranked_posts)],
        ["url", "user_name"],
    )

    with finished_tasks() as tasks:
        recs_by_user = group_ranked_rows(
            factors.FactorModel(store).recommend(seen_df).collect()
        )

    assert [
        [int(row.url) for row in recs_by_user[user]] for user in sorted(recs_by_user)
    ] == ranked_posts[:, 1:7].tolist()
    assert sum_shuffle_writes(tasks) < 70 * len(user_vectors)


def test_solve_shuffles_each_vector_once(session, finished_tasks, tmp_path):
    vector = F.array(*[F.rand(dim * 100).cast("float") for dim in range(32)])
    interactions_df = (
        session.range(5000)
        .selectExpr("string(id) url", "string(id % 500) user_name")
        .withColumn("vector", vector)
    )
    interactions_df = materialize(interactions_df)
    model = factors.FactorModel(Store(session, str(tmp_path / "model")))
    with finished_tasks() as tasks:
        assert (
            len(model.solve(interactions_df, "user_name", np.eye(32)).collect()) == 500
        )
    assert sum_shuffle_writes(tasks, "Bytes") < 1.5 * 5000 * 32 * 4


def test_link_examples_do_not_shuffle_individual_pairs(circles, finished_tasks):
    monthly_members_df = circles.withColumn(
        "year_month", F.expr("explode(array('2015_01', '2015_02'))")
    )
    monthly_members_df = monthly_members_df.filter(
        "year_month = '2015_01' OR url = '0'"
    )
    with finished_tasks() as tasks:
        actual = to_multiset(
            links.build_examples(monthly_members_df, "2015_01", "2015_02")
            .groupBy("past_weight", "met_again")
            .count()
        )
    assert actual == to_multiset([(1, True, PAIRS // 4), (1, False, PAIRS * 3 // 4)])
    assert sum_shuffle_writes(tasks) < PAIRS / 4


def test_new_comment_does_not_shuffle_full_lists_or_graph(
    session, finished_tasks, tmp_path
):
    tables = [
        batch_layer.ACTIVITY,
        batch_layer.MEMBERS,
        batch_layer.GRAPH,
        batch_layer.USER_LISTS,
    ]
    layer = batch_layer.BatchLayer(session, str(tmp_path / "layer"))
    layer.build(
        activity(session, 0, 20_000, "n % 400", "'hot'"),
        [*tables, batch_layer.POST_LISTS],
    )
    with finished_tasks() as merge_tasks:
        layer.merge(activity(session, 20_000, 1, "'new'", "'hot'"), "day")
    with finished_tasks() as summary_tasks:
        assert to_multiset(summarize_users(layer).select("total_weight")) == {
            (400,): 401
        }
    last_entries_df = (
        layer.read(batch_layer.POST_LISTS)
        .filter("position >= 19999")
        .select("position", "user_name")
    )
    assert to_multiset(last_entries_df) == to_multiset(
        [(19_999, "399"), (20_000, "new")]
    )
    assert (
        sum_shuffle_writes(merge_tasks) < 20_000
        and sum_shuffle_writes(summary_tasks) < 400 * 399 / 2
    )


def test_cross_layer_deltas_do_not_shuffle_individual_historical_pairs(
    circles, finished_tasks
):
    arrivals_df = circles.withColumns(
        {"url": F.col("user_name"), "slot": F.lit(10).cast("bigint")}
    )
    with finished_tasks() as tasks:
        assert to_multiset(
            deltas.compute_cross_layer_deltas(arrivals_df, circles, arrivals_df)
            .groupBy("weight")
            .count()
        ) == {(2, PAIRS): 1}
    assert sum_shuffle_writes(tasks) < PAIRS / 4


def test_stored_edges_are_smaller_than_uncompressed_names(session, tmp_path):
    edges_df = session.range(50_000).selectExpr(
        "string(id DIV 100) user_name", "md5(string(id)) neighbor", "1L weight"
    )
    assert (
        batch_layer.BatchLayer(session, str(tmp_path))
        .store.save(batch_layer.GRAPH, edges_df)
        .count()
        == 50_000
    )
    assert (
        sum(path.stat().st_size for path in get_parquet_mtimes(tmp_path))
        < 0.75 * 32 * 50_000
    )


def test_adjacency_partition_size_is_bounded(session, circles):
    session.conf.set("spark.threadkin.taskRows", 4000)
    partition_sizes = (
        graph.adjacency_of(circles, circles)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 2 * PAIRS
        and max(size for _, size in partition_sizes) < 2 * 4000
    )


@pytest.mark.parametrize(
    "name",
    [
        "neighbor_shared_posts",
        "recommendation_documents",
        "exclude_seen_posts",
        "neighbor_posts",
        "recommend_weighted_posts",
        "recommend_posts",
    ],
)
def test_neighbor_query_task_count_scales_with_cooccurrences(
    session, awkward_dir, finished_tasks, name
):
    session.conf.set("spark.threadkin.taskRows", 50)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    query = build_catalog()[name]
    with finished_tasks() as tasks:
        assert to_multiset(query.run(session, awkward_dir)) == to_multiset(
            run_sql(awkward_dir, query.sql)[1]
        )
    shuffle_read_tasks = [
        task
        for task in tasks
        if task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
    ]
    assert max(task["Task Info"]["Index"] for task in shuffle_read_tasks) >= 8


def test_extra_deltas_share_shuffle_with_history_deltas(
    session, circles, finished_tasks
):
    extra_deltas_df = session.sql(
        "SELECT least(md5('0'), md5('4')) user1, greatest(md5('0'), md5('4')) user2, 5L weight"
    )
    with finished_tasks() as tasks:
        actual = to_multiset(
            deltas.compute_history_deltas(circles, circles, extra_deltas_df)
            .groupBy("weight")
            .count()
        )
    assert (
        actual == to_multiset([(1, 800), (2, PAIRS - 1), (7, 1)])
        and sum_shuffle_writes(tasks) < PAIRS / 4
    )


def test_history_deltas_do_not_shuffle_individual_pairs(circles, finished_tasks):
    with finished_tasks() as tasks:
        assert to_multiset(
            deltas.compute_history_deltas(circles, circles).groupBy("weight").count()
        ) == to_multiset([(1, 800), (2, PAIRS)])
    assert sum_shuffle_writes(tasks) < PAIRS / 4


def test_members_are_not_shuffled_once_per_cutoff(session, circles, finished_tasks):
    requests_df = session.range(100).selectExpr("md5('0') AS user_name", "id AS cutoff")
    members_df = circles.withColumn("slot", F.expr("explode(array(NULL, 50L))"))
    with finished_tasks() as tasks:
        assert (
            page_requests._get_members_as_of(
                requests_df, lambda key_filter: key_filter(members_df)
            ).count()
            == 100 * 200
        )
    assert sum_shuffle_writes(tasks) < 100 * 200 / 4


def test_monthly_views_shuffle_comment_bodies_once_per_view(
    session, finished_tasks, tmp_path
):
    comments_df = activity(session, 0, 4000, "n", "n", incompressible_text_sql("n"))
    with finished_tasks() as tasks:
        views = MonthlyViews(session, str(tmp_path / "views")).refresh(comments_df)
    assert to_multiset(views.sizes()) == to_multiset(
        [("2015_01", 4000, 4000, 4000, 0, 0)]
    )
    assert sum_shuffle_writes(tasks, "Bytes") < 3 * 4000 * 1024


def test_batch_views_shuffle_comment_bodies_once_per_view(
    session, finished_tasks, tmp_path
):
    comments_df = activity(session, 0, 4000, "n", "n", incompressible_text_sql("n"))
    views = [batch_layer.USER_POSTS, batch_layer.POST_USERS]
    with finished_tasks() as tasks:
        layer = batch_layer.BatchLayer(session, str(tmp_path / "layer")).build(
            comments_df, views
        )
    assert [layer.read(view).count() for view in views] == [4000, 4000]
    assert sum_shuffle_writes(tasks, "Bytes") < 3 * 4000 * 1024


def test_merge_shuffles_only_changed_edges(session, finished_tasks, tmp_path):
    layer = batch_layer.BatchLayer(session, str(tmp_path / "layer"))
    layer.build(
        activity(session, 0, 800, "n", "n % 4"),
        [batch_layer.ACTIVITY, batch_layer.MEMBERS, batch_layer.GRAPH],
    )
    with finished_tasks() as tasks:
        changes_df = layer.merge(
            activity(session, 800, 800, "n - 800", "4 + n % 400"), "live"
        )
    assert (
        to_multiset(changes_df.select("old_weight", "new_weight")) == {(1, 2): 400}
        and sum_shuffle_writes(tasks) < PAIRS / 4
    )


def test_suggestions_do_not_shuffle_user_names_per_path(session, finished_tasks):
    raw_members_df = session.range(4000).selectExpr(
        "string(id DIV 10) AS url",
        f"{incompressible_text_sql('pmod(hash(id), 1000)')} AS user_name",
    )
    members_df = materialize(raw_members_df.distinct())
    with finished_tasks() as tasks:
        suggestions = neighbors.get_suggested_users(members_df).collect()
    assert suggestions and all(
        len(row.suggested) == 1024 and row.suggested != row.user_name
        for row in suggestions
    )
    assert sum_shuffle_writes(tasks, "Bytes") < 8 * 4000 * 1024


def test_comment_bodies_are_not_shuffled_with_every_candidate(session, finished_tasks):
    neighbors_df = session.range(6000).selectExpr(
        "id DIV 6 AS user_name", "id % 6 + 1 AS rank", "id % 1000 AS neighbor"
    )
    candidates_df = session.range(5000).selectExpr(
        "id DIV 5 AS user_name",
        "id % 5 + 1 AS place",
        "id AS url",
        "'' AS title",
        f"{incompressible_text_sql('id')} AS body",
    )
    with finished_tasks() as tasks:
        recs = recommend.recommend(
            neighbors_df,
            candidates_df,
            neighbors_df.selectExpr("neighbor * 5 AS url", "user_name"),
        ).collect()
    assert len(recs) == 6000 and all(row.url == row.other_user * 5 + 1 for row in recs)
    assert sum_shuffle_writes(tasks, "Bytes") < 2 * 5000 * 1024


def test_history_weights_are_stored_without_shuffling_pairs(
    session, circles, finished_tasks, tmp_path
):
    session.conf.set("spark.threadkin.taskRows", 20_000)
    history_df = materialize(
        circles.withColumn("url", F.expr("explode(array(url, concat(url, '/again')))"))
    )
    feed_df = circles.selectExpr(
        "1L arrival_no",
        "timestamp_seconds(1) arrived_at",
        "'1' id",
        "user_name author",
        "'1' created_utc",
        "url",
    )
    job = StreamJob(
        session,
        str(tmp_path / "job"),
        [partial(add_history_weights, lambda key_filter: key_filter(history_df))],
    )
    with finished_tasks() as tasks:
        job.process(feed_df, 0)
    expected = to_multiset([(2, 800), (4, PAIRS)])
    assert to_multiset(job.read(GRAPH).groupBy("weight").count()) == expected
    assert sum_shuffle_writes(tasks, "Bytes") < 6 * PAIRS

    with job.store.transaction():
        job.store.compact(GRAPH)
    assert to_multiset(job.store.scan(GRAPH).groupBy("weight").count()) == expected


def test_merge_above_broadcast_threshold_does_not_shuffle_stored_rows(
    session, finished_tasks, tmp_path
):
    session.conf.set("spark.threadkin.broadcastBytes", 20_000)
    layer = batch_layer.BatchLayer(session, str(tmp_path / "layer"))
    tables = [batch_layer.ACTIVITY, batch_layer.MEMBERS, batch_layer.GRAPH]
    layer.build(activity(session, 0, 60_000, "n", "n"), tables)
    with finished_tasks() as tasks:
        changes_df = layer.merge(
            activity(session, 59_500, 1000, "n", "n % 60000"), "day"
        )
    assert (
        to_multiset(changes_df.select("old_weight", "new_weight")) == {(0, 1): 500}
        and sum_shuffle_writes(tasks) < 60_000 / 2
    )


def test_view_task_count_scales_with_comment_count(session, tmp_path):
    session.conf.set("spark.threadkin.taskRows", 1000)
    layer = batch_layer.BatchLayer(session, str(tmp_path / "layer"))
    layer.build(
        activity(session, 0, 4000, "n", "n"),
        [batch_layer.ACTIVITY, batch_layer.POST_USERS],
    )
    rows_per_file = [
        count
        for _, count in layer.read(batch_layer.POST_USERS)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) < 400
