"""Tests that evaluate the machine learning models on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    run_domain_query,
    to_multiset,
    group_by_key,
    plain_graph,
    group_ranked_rows,
)
from threadkin.learning import best_products, factors, links, segments, titles
from threadkin.learning.factors import FactorModel, AlsConfig
from threadkin.queries import learning
from threadkin.queries.definitions import edges_sql
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store
from threadkin.streaming.factors import FactorUpdater
from threadkin.streaming.job import StreamJob

BOTH_SITES = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def assert_ranked_by_score(rows, expected_count):
    assert len({row.url for row in rows}) == len(rows) == expected_count
    assert all(math.isfinite(row.score) for row in rows)
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


@BOTH_SITES
def test_factor_model_outperforms_popularity_baseline(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    recs_by_user = group_ranked_rows(
        learning.factor_recommendations(spark, data_dir, str(tmp_path)).collect()
    )

    last_post_sql = (
        "SELECT author, arg_max(url, (id, retrieved_on)) FROM history GROUP BY author"
    )
    held_out = dict(
        run_domain_query(data_dir, f"{last_post_sql} HAVING count(DISTINCT url) >= 5")
    )
    training_urls = {
        user: urls - {held_out.get(user)}
        for user, urls in plain_graph(data_dir).posts_of.items()
    }
    user_count_by_url = Counter(url for urls in training_urls.values() for url in urls)
    popular_urls = sorted(
        user_count_by_url, key=lambda url: (-user_count_by_url[url], url)
    )
    assert recs_by_user.keys() == training_urls.keys()
    for user, seen_urls in training_urls.items():
        assert_ranked_by_score(
            recs_by_user[user], min(6, len(user_count_by_url) - len(seen_urls))
        )
        assert {
            row.url for row in recs_by_user[user]
        } <= user_count_by_url.keys() - seen_urls

    hits = sum(
        url in [row.url for row in recs_by_user[user]] for user, url in held_out.items()
    )
    baseline_hits = sum(
        url
        in [
            candidate
            for candidate in popular_urls
            if candidate not in training_urls[user]
        ][:6]
        for user, url in held_out.items()
    )
    metadata = Store(spark, str(tmp_path)).notes
    assert (metadata["held_out"], metadata["hits"], metadata["popular_hits"]) == (
        len(held_out),
        hits,
        baseline_hits,
    )
    assert hits > 2 * baseline_hits or data == "awkward_dir"


@pytest.mark.parametrize("boxes", [1000, 3])
def test_saved_factor_model_scores_and_solutions_match_brute_force(
    strained, awkward_dir, tmp_path, monkeypatch, boxes
):
    members_df = SiteDataset(strained, awkward_dir).members
    als_config = AlsConfig(rank=3, iterations=2)
    FactorModel.train(members_df, Store(strained, str(tmp_path)), als_config)
    model = FactorModel(Store(strained, str(tmp_path)))
    user_vectors = {
        row.user_name: row.vector
        for row in model.store.read(factors.USER_VECTORS).collect()
    }
    post_vectors = {
        row.url: row.vector for row in model.store.read(factors.POST_VECTORS).collect()
    }

    monkeypatch.setattr(factors, "_VECTORS_PER_CHUNK", 8)
    monkeypatch.setattr(best_products, "_MAX_BOXES", boxes)
    interactions_df = members_df.join(model.store.read(factors.POST_VECTORS), "url")
    solved_vectors = dict(
        model.solve(
            interactions_df, "user_name", model.gram_matrix(factors.POST_VECTORS)
        ).collect()
    )
    recs_by_user = group_ranked_rows(model.recommend(members_df).collect())

    post_matrix = np.array(list(post_vectors.values()))
    for user, seen_urls in plain_graph(awkward_dir).posts_of.items():
        scores = {
            url: np.dot(user_vectors[user], vector)
            for url, vector in post_vectors.items()
            if url not in seen_urls
        }
        assert [row.score for row in recs_by_user[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:6]
        )
        assert [row.score for row in recs_by_user[user]] == pytest.approx(
            [scores[row.url] for row in recs_by_user[user]]
        )

        seen_matrix = np.array([post_vectors[url] for url in seen_urls])
        normal_matrix = (
            post_matrix.T @ post_matrix
            + als_config.confidence * seen_matrix.T @ seen_matrix
        )
        normal_matrix += (
            als_config.regularization * len(seen_matrix) * np.eye(als_config.rank)
        )
        assert solved_vectors[user] == pytest.approx(
            np.linalg.solve(
                normal_matrix, (1 + als_config.confidence) * seen_matrix.sum(0)
            ),
            abs=1e-5,
        )


def test_streaming_recommendations_for_new_users_and_posts_favor_shared_subreddits(
    spark, sample_dir
):
    rows = learning.stream_factor_updates(spark, sample_dir).collect()

    archive_graph = plain_graph(sample_dir)
    interactions = run_domain_query(
        sample_dir,
        "SELECT author, url, subreddit_id FROM (FROM history UNION ALL BY NAME FROM live)",
    )
    seen_urls = group_by_key(row[:2] for row in interactions)
    user_subreddits = group_by_key(row[::2] for row in interactions)
    post_subreddits = group_by_key(row[1:] for row in interactions)
    recs_by_user = group_ranked_rows(rows)
    assert recs_by_user.keys() == {
        name for (name,) in run_domain_query(sample_dir, "SELECT author FROM live")
    }
    for user, recs in recs_by_user.items():
        assert_ranked_by_score(recs, 6)
        assert not {row.url for row in recs} & seen_urls[user]
    assert all(
        (row.new_user, row.new_post)
        == (
            row.user_name not in archive_graph.weights,
            row.url not in archive_graph.users_of,
        )
        for row in rows
    )

    baseline_rate = np.mean(
        [
            bool(user_subreddits[user] & subreddits)
            for user in recs_by_user
            for subreddits in post_subreddits.values()
        ]
    )
    for cold_start_rows in (
        [row for row in rows if row.new_user],
        [row for row in rows if row.new_post],
    ):
        assert (
            np.mean(
                [
                    bool(user_subreddits[row.user_name] & post_subreddits[row.url])
                    for row in cold_start_rows
                ]
            )
            > 2 * baseline_rate
        )


def test_all_live_users_and_posts_get_vectors_with_empty_archive(
    spark, awkward_dir, empty_dir, tmp_path
):
    site = SiteDataset(spark, awkward_dir)
    read_history = SiteDataset(spark, empty_dir).stored_members
    model = FactorModel.train(read_history(None), Store(spark, str(tmp_path)))
    job = StreamJob(spark, str(tmp_path), [FactorUpdater(model, read_history)])
    job.process(site.feed, 0)
    for table, key in (
        (factors.USER_VECTORS, "user_name"),
        (factors.POST_VECTORS, "url"),
    ):
        valid_vectors_df = job.read(table).filter(
            "exists(vector, x -> x != 0) AND NOT exists(vector, x -> isnan(x))"
        )
        assert to_multiset(valid_vectors_df.select(key)) == to_multiset(
            site.live.select(key).distinct()
        )


def test_link_prediction_auc_exceeds_threshold(spark, sample_dir, tmp_path):
    rows = learning.link_prediction(spark, sample_dir, str(tmp_path)).collect()

    positive_scores, negative_scores = (
        np.sort([row.probability for row in rows if row.met_again == label])
        for label in (True, False)
    )
    auc = (
        (
            np.searchsorted(negative_scores, positive_scores, "left")
            + np.searchsorted(negative_scores, positive_scores, "right")
        ).mean()
        / 2
        / len(negative_scores)
    )
    metadata = Store(spark, str(tmp_path)).notes
    assert auc > 0.7 and metadata["area_under_roc"] == pytest.approx(auc)
    assert len(PipelineModel.load(metadata["model"]).stages[-1].coefficients) == len(
        links.FEATURES
    )


def test_link_predictions_cover_past_pairs_without_test_month_leakage(
    strained, awkward_dir, tmp_path
):
    members_df = materialize(
        SiteDataset(strained, awkward_dir).members_by("year_month")
    )
    altered_members_df = members_df.filter(
        "year_month < '2015_12' OR user_name < 'user2'"
    )
    predictions_df, altered_predictions_df = (
        links.predict_links(df, Store(strained, str(tmp_path)))
        for df in (members_df, altered_members_df)
    )

    expected_sql = f"""
        SELECT user1, user2, past.weight, later.weight IS NOT NULL
        FROM {edges_sql("history WHERE year_month < '2015_12'")} past
        LEFT JOIN {edges_sql("history WHERE year_month = '2015_12'")} later USING (user1, user2)
    """
    assert to_multiset(predictions_df.drop("probability")) == to_multiset(
        run_domain_query(awkward_dir, expected_sql)
    )
    assert to_multiset(predictions_df.drop("met_again")) == to_multiset(
        altered_predictions_df.drop("met_again")
    )


def test_link_probability_defaults_to_half_without_training_month(
    spark, awkward_dir, tmp_path
):
    members_df = materialize(
        SiteDataset(spark, awkward_dir)
        .members_by("year_month")
        .filter("year_month >= '2015_11'")
    )
    predictions_df = links.predict_links(members_df, Store(spark, str(tmp_path)))
    assert to_multiset(predictions_df.select("probability")).keys() == {(0.5,)}


@BOTH_SITES
def test_user_segment_clustering_converges(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    rows = learning.user_segments(spark, data_dir, str(tmp_path)).collect()

    comment_counts = defaultdict(Counter)
    counts_sql = "SELECT author, subreddit_id, count(DISTINCT id) FROM archive WHERE author <> '[deleted]' GROUP BY ALL"
    for user, subreddit, num_comments in run_domain_query(
        data_dir, f"{counts_sql} HAVING subreddit_id IS NOT NULL"
    ):
        comment_counts[user][subreddit] = num_comments
    assert sorted(row.user_name for row in rows) == sorted(comment_counts)
    subreddits = sorted(
        {
            subreddit
            for subreddit_counts in comment_counts.values()
            for subreddit in subreddit_counts
        }
    )
    profiles = np.array(
        [
            [
                comment_counts[row.user_name][subreddit]
                / comment_counts[row.user_name].total()
                for subreddit in subreddits
            ]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    distances = np.array([row.distance for row in rows])
    centroids = {label: profiles[labels == label].mean(0) for label in set(labels)}

    assert centroids.keys() <= set(range(20))
    assert distances == pytest.approx(
        ((profiles - [centroids[label] for label in labels]) ** 2).sum(1), abs=1e-9
    )
    assert distances == pytest.approx(
        np.min(
            [((profiles - centroid) ** 2).sum(1) for centroid in centroids.values()], 0
        ),
        abs=1e-6,
    )
    assert distances.sum() < 0.5 * ((profiles - profiles.mean(0)) ** 2).sum()
    for segment, num_users, subreddit, share in (
        Store(spark, str(tmp_path)).read(segments.SEGMENT_PROFILES).collect()
    ):
        assert (num_users, share) == pytest.approx(
            (sum(labels == segment), centroids[segment][subreddits.index(subreddit)])
        )


def test_title_matching_favors_user_subreddits(spark, sample_dir):
    recs_by_user = group_ranked_rows(
        learning.new_post_matching(spark, sample_dir).collect()
    )

    user_subreddits = group_by_key(
        run_domain_query(
            sample_dir,
            "SELECT author, subreddit_id FROM history SEMI JOIN page_requests ON author = user_name",
        )
    )
    post_subreddits = group_by_key(
        run_domain_query(
            sample_dir,
            "SELECT url, subreddit_id FROM live SEMI JOIN live_titles USING (url) ANTI JOIN history USING (url)",
        )
    )
    assert recs_by_user.keys() == user_subreddits.keys()
    for recs in recs_by_user.values():
        assert_ranked_by_score(recs, 6)
        assert {row.url for row in recs} <= post_subreddits.keys()

    def compute_match_rate(pairs):
        return np.mean(
            [
                bool(user_subreddits[user] & post_subreddits[url] - {None})
                for user, url in pairs
            ]
        )

    match_rate = compute_match_rate(
        (user, row.url) for user, recs in recs_by_user.items() for row in recs
    )
    assert match_rate > 2 * compute_match_rate(
        (user, url) for user in user_subreddits for url in post_subreddits
    )


def test_saved_interests_score_new_titles(spark, tmp_path):
    history = [
        ("ann", "a", "The kiln"),
        ("ann", "b", "The KILN again"),
        ("bob", "c", "The gambit"),
        ("cat", "d", None),
    ]
    titles.learn_interests(
        spark.createDataFrame(history, "user_name string, url string, title string"),
        Store(spark, str(tmp_path)),
    )

    new_posts_df = spark.createDataFrame(
        [("x", "A new gambit"), ("y", "Kiln for sale!"), ("z", "")],
        "url string, title string",
    )
    recs_by_user = group_ranked_rows(
        titles.match_titles(Store(spark, str(tmp_path)), new_posts_df).collect()
    )

    assert {user: [row.url for row in recs] for user, recs in recs_by_user.items()} == {
        "ann": ["y", "x", "z"],
        "bob": ["x", "y", "z"],
        "cat": ["x", "y", "z"],
    }


@BOTH_SITES
def test_embeddings_place_users_near_their_strongest_neighbor(request, spark, data):
    data_dir = request.getfixturevalue(data)
    embeddings = dict(learning.user_embeddings(spark, data_dir).collect())

    reference_graph = plain_graph(data_dir)
    embedding_matrix = np.array(list(embeddings.values()))
    assert embeddings.keys() == {
        user for user, weights in reference_graph.weights.items() if weights
    }
    assert embedding_matrix.shape[1] == 32 and np.linalg.norm(
        embedding_matrix, axis=1
    ) == pytest.approx(1)
    above_median_similarity = [
        np.dot(embedding, embeddings[reference_graph.closest(user)[0][1]])
        > np.median(embedding_matrix @ embedding)
        for user, embedding in embeddings.items()
    ]
    assert np.mean(above_median_similarity) > 0.95 or data == "awkward_dir"
