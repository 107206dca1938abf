"""Skewed keys must not change results or unbalance partitions."""

from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    PlainGraph,
    to_multiset,
    group_by_key,
    get_executed_plan,
    running_ahead,
)
from threadkin.operators import graph, neighbors, nominations
from threadkin.operators.joins import build_key_filter, lookup_join, tiled_join
from threadkin.operators.ranking import (
    join_first_entries,
    number_rows,
    with_running_totals,
    top_per_group,
)
from threadkin.storage.scratch import materialize

MASK_OVERFLOW_POSTS = [
    {(post + step * (1 + post % 3)) % 25 for step in range(8)} for post in range(70)
]


def max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def unmerged(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    posts=st.lists(
        st.sets(st.integers(0, 24), min_size=1, max_size=16), min_size=3, max_size=10
    )
)
@example(
    posts=[
        set(range(20)),
        set(range(10, 25)),
        set(range(8, 18)),
        {0, 1, 19},
        {0, 19},
        {24, 3},
    ]
)
@example(posts=MASK_OVERFLOW_POSTS)
def test_hot_post_optimizations_match_reference_graph(strained, posts):
    pairs = [
        (f"p{post}", f"u{user:02d}")
        for post, users in enumerate(posts)
        for user in users
    ]
    members = materialize(
        strained.createDataFrame(pairs, "url string, user_name string")
    )
    reference = PlainGraph(pairs)
    weights = reference.weights

    by_weight = group_by_key(
        ((user, weight), name)
        for user in weights
        for name, weight in weights[user].items()
    )
    expected = {
        graph.adjacency_of: [(a, b, n) for a in weights for b, n in weights[a].items()],
        graph.co_comment_edges: [
            (a, b, n) for a in weights for b, n in weights[a].items() if a < b
        ],
        neighbors.repeated_ties: [
            (a, b) for a in weights for b, n in weights[a].items() if a < b and n > 1
        ],
        neighbors.greatest_per_weight: [
            (*key, max(names), len(names) - 1) for key, names in by_weight.items()
        ],
        neighbors.top_neighbors: [
            (user, rank, name, weight)
            for user in weights
            for rank, (weight, name) in enumerate(reference.closest(user), 1)
        ],
        neighbors.degrees: [
            (
                user,
                len(reference.posts_of[user]),
                len(user_weights),
                user_weights.total(),
                max(user_weights.values(), default=0),
            )
            for user, user_weights in weights.items()
        ],
    }
    with running_ahead(
        {operator: partial(operator, members) for operator in expected}
    ) as get_result:
        for operator, expected_rows in expected.items():
            assert to_multiset(get_result(operator)[1]) == to_multiset(
                expected_rows
            ), operator.__name__


def test_top_neighbors_avoids_enumerating_hot_post_pairs(spark):
    """Enumerating this post's user pairs would produce five billion rows."""
    users = spark.range(100_000).selectExpr(
        "id", "format_string('u%05d', id) AS user_name"
    )
    members = users.selectExpr(
        "explode(array('hot', string(id DIV 2))) AS url", "user_name"
    )

    top = neighbors.top_neighbors(materialize(members), k=3)

    assert to_multiset(top.groupBy("rank", "weight").count()) == to_multiset(
        [(1, 2, 100_000), (2, 1, 100_000), (3, 1, 100_000)]
    )


def test_top_neighbors_prunes_candidate_pairs_for_overlapping_hot_posts(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    session = spark.newSession()
    session.conf.set("spark.threadkin.crowdSize", 20)
    incidence = (
        rng.random((4000, 200)) < np.minimum(rng.zipf(1.8, (4000, 1)), 150) / 200
    )
    rows = [(f"p{post}", f"u{user:04d}") for user, post in zip(*np.nonzero(incidence))]
    members = materialize(session.createDataFrame(rows, "url string, user_name string"))
    candidate_counts = []
    original = nominations.with_shared_posts
    monkeypatch.setattr(
        nominations,
        "with_shared_posts",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or original(pairs, *args),
    )

    actual = to_multiset(neighbors.top_neighbors(members))

    weights = (incidence.astype("float32") @ incidence.T).astype(int) * ~np.eye(
        4000, dtype=bool
    )
    top_indices = np.argsort(weights, axis=1, kind="stable")[:, :-7:-1]
    assert actual == to_multiset(
        (f"u{user:04d}", position + 1, f"u{neighbor:04d}", weights[user, neighbor])
        for (user, position), neighbor in np.ndenumerate(top_indices)
        if weights[user, neighbor]
    )
    assert 0 < sum(candidate_counts) < weights.sum() / 20


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    df = materialize(
        spark.range(3000, numPartitions=1).selectExpr("'hot' AS url", "id")
    )
    joined = tiled_join(df, df, "url")
    assert joined.agg(F.count("*"), F.sum(F.col("a.id") * F.col("b.id"))).first() == (
        3000**2,
        sum(range(3000)) ** 2,
    )
    assert max_partition_share(joined) < 0.3


@pytest.mark.parametrize(
    "limits",
    [{}, {"tileRows": 20, "broadcastBytes": 0}],
    ids=["few_tiles", "many_tiles"],
)
def test_adjacency_distributes_hot_post_and_bot_across_partitions(unmerged, limits):
    for name, value in limits.items():
        unmerged.conf.set(f"spark.threadkin.{name}", value)
    hot_post_members = unmerged.range(1500, numPartitions=1).selectExpr(
        "'hot' AS url", "string(id) AS user_name"
    )
    bot_post_members = unmerged.range(9000).selectExpr(
        "string(id) AS url", "explode(array('bot', string(id % 3000))) AS user_name"
    )
    adjacency = graph.adjacency_of(
        materialize(hot_post_members.union(bot_post_members))
    )

    assert to_multiset(adjacency.groupBy("weight").count()) == to_multiset(
        [(1, 1500 * 1499), (3, 2 * 3000)]
    )
    assert (
        max_partition_share(adjacency) < 0.3
        and max_partition_share(adjacency.filter("user_name > 'a'")) < 0.3
    )


def test_running_totals_distribute_hot_key_across_partitions(unmerged):
    df = unmerged.range(3000).selectExpr("if(id % 10 = 0, 'cold', 'hot') AS key", "id")
    totals = with_running_totals(df, ["key"], ["id desc"], total=F.col("id"))

    groups = {
        "cold": range(2990, -1, -10),
        "hot": [n for n in range(2999, 0, -1) if n % 10],
    }
    assert to_multiset(totals) == to_multiset(
        (key, *entry)
        for key, ids in groups.items()
        for entry in zip(ids, accumulate(ids))
    )
    assert max_partition_share(totals.filter("total >= 0")) < 0.5


def test_number_rows_distributes_identical_rows_across_partitions(unmerged):
    numbered = number_rows(
        unmerged.range(4000, numPartitions=8).selectExpr("'hot' AS key", "1 AS time"),
        ["key"],
        ["time"],
        "place",
    )
    assert sorted(row.place for row in numbered.collect()) == list(range(4000))
    assert max_partition_share(numbered.filter("place >= 0")) < 0.5


def test_join_first_entries_supports_any_prefix_length(spark):
    lengths = spark.sql("VALUES (1), (10000), (10001), (99999)").toDF("length")
    prefixes = join_first_entries(
        lengths, F.col("length"), spark.range(25_000), [], ["id"]
    )
    actual = prefixes.groupBy("length").agg(F.count("*"), F.max("id") + 1)
    assert to_multiset(actual) == to_multiset(
        (n, min(n, 25_000), min(n, 25_000)) for n in (1, 10_000, 10_001, 99_999)
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "3, Partial" in get_executed_plan(
        top_per_group(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
        )
    )


def test_lookup_join_to_own_aggregate_uses_skew_join(unmerged):
    unmerged.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    unmerged.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = unmerged.range(100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize(
    "keys, strategy",
    [(2, "PushedFilters: [In(id"), (20, "BroadcastHashJoin"), (200, "SortMergeJoin")],
)
def test_key_filter_selects_strategy_by_measured_size(unmerged, keys, strategy):
    unmerged.conf.set("spark.threadkin.listedKeys", 3)
    unmerged.conf.set("spark.threadkin.broadcastBytes", 1500)
    filtered = build_key_filter(unmerged.range(keys), "id")(
        materialize(unmerged.range(1000))
    )
    assert filtered.count() == keys and strategy in get_executed_plan(filtered)
