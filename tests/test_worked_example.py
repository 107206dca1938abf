"""Tests on a dataset small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from threadkin.operators import deltas, graph, recommend
from threadkin.operators.activity import aggregate_members
from threadkin.operators.ego import build_ego_links, build_ego_nodes
from threadkin.operators.neighbors import top_neighbors

VISITS = "ann:p1 ann:p1 bob:p1 cat:p1 ann:p2 bob:p2 bob:p3 dan:p3 cat:p4 eve:p4 dan:p5 eve:p5 fay:p6"


def make_activity_df(spark, visits):
    rows = [
        (*visit.split(":"), 100 + index, f"c{index:02d}")
        for index, visit in enumerate(visits.split())
    ]
    df = spark.createDataFrame(
        rows, "user_name string, url string, created_utc long, id string"
    )
    return df.selectExpr(
        "*", "0L AS retrieved_on", "0L AS slot", "upper(url) AS title", "'text' AS body"
    ).cache()


@pytest.fixture(scope="module")
def history(spark):
    return make_activity_df(spark, VISITS)


@pytest.fixture(scope="module")
def members(history):
    return aggregate_members(history)


@pytest.fixture(scope="module")
def arrivals(spark):
    return make_activity_df(spark, "ann:p3 ann:p3 gus:p3")


def test_weights_count_shared_posts_and_not_comments(members):
    unit_weight_pairs = [
        ("ann", "cat"),
        ("bob", "cat"),
        ("bob", "dan"),
        ("cat", "eve"),
        ("dan", "eve"),
    ]
    assert to_multiset(graph.co_comment_edges(members)) == to_multiset(
        [("ann", "bob", 2), *[(*pair, 1) for pair in unit_weight_pairs]]
    )


def test_each_neighbor_recommends_their_earliest_unseen_post(history, members):
    recommendations = recommend.recommend(
        top_neighbors(members), recommend.build_batch_offers(history), members
    )
    expected = {
        "ann": [(1, "bob", "p3"), (2, "cat", "p4")],
        "bob": [(2, "dan", "p5"), (3, "cat", "p4")],
        "cat": [(1, "eve", "p5"), (2, "bob", "p2"), (3, "ann", "p2")],
        "dan": [(1, "eve", "p4"), (2, "bob", "p1")],
        "eve": [(1, "dan", "p3"), (2, "cat", "p1")],
    }
    assert to_multiset(recommendations.drop("title", "body")) == to_multiset(
        (user, *row) for user in expected for row in expected[user]
    )


def test_ego_graph_is_numbered_breadth_first(spark, members):
    centers = spark.createDataFrame(
        [("ann",), ("fay",), ("",), (None,)], "user_name string"
    )

    ann_nodes = [
        ("ann", 0, 0),
        ("bob", 1, 1),
        ("cat", 1, 2),
        ("dan", 2, 3),
        ("eve", 2, 4),
    ]
    assert to_multiset(build_ego_nodes(members, centers)) == to_multiset(
        [("fay", "fay", 0, 0), *[("ann", *node) for node in ann_nodes]]
    )
    links = [(0, 1, 2), (0, 2, 1), (1, 2, 1), (1, 3, 1), (2, 4, 1)]
    assert to_multiset(build_ego_links(members, centers)) == to_multiset(
        ("ann", *link) for link in links
    )


def test_first_comment_on_post_increments_weight_with_each_member(members, arrivals):
    weight_deltas = deltas.compute_shared_post_deltas(
        deltas.compare_comment_counts(members, aggregate_members(arrivals))
    )
    pairs = [
        ("ann", "bob"),
        ("ann", "dan"),
        ("ann", "gus"),
        ("bob", "gus"),
        ("dan", "gus"),
    ]
    assert to_multiset(weight_deltas) == to_multiset((*pair, 1) for pair in pairs)


def test_membership_ends_only_when_last_comment_is_removed(spark, members):
    removed = aggregate_members(make_activity_df(spark, "ann:p1 dan:p3")).withColumn(
        "comments", -F.col("comments")
    )
    assert to_multiset(
        deltas.compute_shared_post_deltas(
            deltas.compare_comment_counts(members, removed)
        )
    ) == to_multiset([("bob", "dan", -1)])


def test_activity_weighting_counts_every_comment(members, arrivals):
    slot_members = aggregate_members(arrivals, ["slot"])
    comment_counts = deltas.compare_comment_counts(
        slot_members.limit(0), slot_members, ["slot"]
    )

    assert to_multiset(deltas.compute_same_slot_deltas(comment_counts)) == to_multiset(
        [(0, "ann", "gus", 4)]
    )
    assert to_multiset(
        deltas.compute_history_deltas(slot_members, members)
    ) == to_multiset([("ann", "ann", 10), ("ann", "bob", 6), ("ann", "cat", 4)])
