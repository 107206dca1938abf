"""Tests for per-task memory usage in neighbor searches. All names and text are synthetic."""

import re

import pytest

from tests.awkward_site import write_site
from tests.support import (
    PlainGraph,
    run_domain_query,
    to_multiset,
    get_executed_plan,
    run_sql,
)
from threadkin.operators import graph
from threadkin.operators.activity import build_archived_activity, aggregate_members
from threadkin.plans.batch_layer import OFFERS, BatchLayer
from threadkin.queries.catalog import build_catalog
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize

PAIR_HASH_AGGREGATE_PATTERN = re.compile(
    r"\bHashAggregate\(keys=\[user_name#[^\]]*neighbor#[^\]]*\], functions=\[count"
)
MEMBER_HASH_AGGREGATE_PATTERN = re.compile(
    r"\bHashAggregate\(keys=\[url#\d+, user_name#\d+\], functions=\[\]"
)
NEIGHBOR_QUERIES = [
    "neighbor_shared_posts",
    "recommendation_documents",
    "exclude_seen_posts",
    "neighbor_posts",
    "recommend_posts",
]
NUM_COMMENTS = 20_000


@pytest.fixture
def outgrown(spark):
    """Return a session with auto-broadcast disabled and far too few shuffle partitions for the input."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.threadkin.taskRows", 5000)
    return session


@pytest.fixture(scope="module")
def talkative_dir(tmp_path_factory) -> str:
    """Write a skewed dataset of many comments by few users: half in one thread, a third by one bot."""
    comments = [
        {
            "id": str(n),
            "retrieved_on": 1,
            "created_utc": str(n % 997),
            "author": f"user{n % 101}" if n % 3 else "bot",
            "link_id": f"t3_{n % 101 % 20 + 1 if n % 2 else 0}",
        }
        for n in range(NUM_COMMENTS)
    ]
    tables = {
        "archive_comments": comments,
        "submissions": [
            {"name": f"t3_{n}", "pool_no": n, "url": f"post{n}", "title": str(n)}
            for n in range(21)
        ],
        "page_requests": [
            {"request_id": n, "user_name": f"user{n}"} for n in range(10)
        ],
    }
    return write_site(tmp_path_factory.mktemp("talkative"), tables)


def max_shuffle_records_read(tasks) -> int:
    return max(
        task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
    )


@pytest.mark.parametrize("name", NEIGHBOR_QUERIES)
def test_neighbor_queries_avoid_hash_aggregate_over_all_pairs(
    spark, awkward_dir, written_plans, name
):
    query = build_catalog()[name]
    with written_plans() as plans:
        result = query.run(spark, awkward_dir)
    assert to_multiset(result) == to_multiset(run_sql(awkward_dir, query.sql)[1])
    assert not any(
        map(PAIR_HASH_AGGREGATE_PATTERN.search, [*plans, get_executed_plan(result)])
    )


def test_adjacency_is_exact_for_hot_users_and_edge_case_names(strained):
    names = ["", "\n", "a\nb", "a", "b", "a\n", "é🙂", " "]
    pairs = [
        (f"p{post}", user)
        for post in range(24)
        for user in {"bot", names[post % 8], names[post // 3]}
    ]
    members = materialize(
        strained.createDataFrame([*pairs, ("p0", None)], "url string, user_name string")
    )
    weights = PlainGraph(pairs).weights
    assert to_multiset(graph.adjacency_of(members)) == to_multiset(
        (a, b, n) for a in weights for b, n in weights[a].items()
    )


def test_documents_are_built_without_reading_comment_bodies(
    spark, awkward_dir, written_plans
):
    with written_plans() as plans:
        assert (
            not build_catalog()["recommendation_documents"]
            .run(spark, awkward_dir)
            .isEmpty()
        )
    assert not any("body#" in plan for plan in plans)


def test_offers_are_not_ranked_in_join_stage(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(
        build_catalog()["exclude_seen_posts"].run(session, awkward_dir)
    )
    ranking_subplan = re.split(
        r"WindowGroupLimit \[user_name#\d+\], \[created_utc#.*Partial", plan
    )[1]
    assert re.search("Exchange|Join", ranking_subplan)[0] == "Exchange"


def test_offer_shuffle_reads_per_task_stay_bounded_on_large_input(
    outgrown, talkative_dir, finished_tasks
):
    query = build_catalog()["neighbor_posts"]
    with finished_tasks() as tasks:
        offers = to_multiset(query.run(outgrown, talkative_dir))
    assert offers and offers == to_multiset(run_sql(talkative_dir, query.sql)[1])
    assert max_shuffle_records_read(tasks) < NUM_COMMENTS / 5


@pytest.mark.parametrize("tile_rows", [4, 100_000])
def test_repartitioned_join_preserves_all_comments_with_and_without_skew(
    outgrown, awkward_dir, tile_rows
):
    outgrown.conf.set("spark.threadkin.taskRows", 200)
    outgrown.conf.set("spark.threadkin.tileRows", tile_rows)
    site = SiteDataset(outgrown, awkward_dir)
    expected = build_archived_activity(site.comments, site.submissions)
    assert site.history.schema == expected.schema and to_multiset(
        site.history
    ) == to_multiset(expected)
    assert to_multiset(site.members_by("year_month")) == to_multiset(
        aggregate_members(expected, ["year_month"])
    )
    assert to_multiset(site.all_members) == to_multiset(
        run_domain_query(awkward_dir, "SELECT url, author FROM merged_members")
    )
    assert (
        site.history.rdd.getNumPartitions() > 2
        and len(site.all_members.inputFiles()) > 2
    )


def test_stored_offers_are_selected_without_shuffling_all_comment_bodies(
    outgrown, finished_tasks, tmp_path
):
    body_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(id, ':', n), 512)), '') AS body"
    columns = [
        "string(id) id",
        "1L retrieved_on",
        "string(id % 80) user_name",
        "id created_utc",
        "'' url",
        "'' title",
    ]
    # No partition exceeds the per-user offer limit, so a map-side limit cannot drop any rows.
    comments = outgrown.range(4000, numPartitions=10).selectExpr(*columns, body_expr)
    with finished_tasks() as tasks:
        layer = BatchLayer(outgrown, str(tmp_path / "layer")).build(comments, [OFFERS])
    assert to_multiset(layer.read(OFFERS)) == to_multiset(
        comments.filter("created_utc < 400").select(*OFFERS.schema.names)
    )
    shuffle_bytes = sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in tasks
    )
    assert shuffle_bytes < 4000 * 1024 / 2


def test_merging_members_of_both_layers_sizes_partitions_by_row_count(
    outgrown, talkative_dir, written_plans
):
    query = build_catalog()["recommend_posts"]
    with written_plans() as plans:
        recommendations = to_multiset(query.run(outgrown, talkative_dir))
    assert recommendations and recommendations == to_multiset(
        run_sql(talkative_dir, query.sql)[1]
    )
    assert not any(map(MEMBER_HASH_AGGREGATE_PATTERN.search, plans))
    assert any(
        re.search(r"hashpartitioning\(url#\d+, user_name#\d+, \d+\), REPARTITION", plan)
        for plan in plans
    )
