"""Machine learning queries for recommendations, predictions and user representations.

Each query saves its model under ``output``, or in scratch storage by default. Evaluation metrics are
logged and recorded in that store's ``notes``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.learning import embeddings, holdout, links, segments, titles
from threadkin.learning.factors import FactorModel
from threadkin.operators.recommend import latest_titles, filter_unseen
from threadkin.queries.site import SiteDataset
from threadkin.storage.scratch import materialize
from threadkin.storage.store import HIGH_COMPRESSION_CODEC, Store
from threadkin.streaming.factors import FactorUpdater
from threadkin.streaming.job import StreamJob
from threadkin.streaming.replay import FeedReplayer

_log = logging.getLogger(__name__)


def factor_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend six unseen posts per user from latent factors, comparing holdout hits with a popularity baseline."""
    site = SiteDataset(spark, data_dir)
    store = Store(spark, output or site.output("factors"))
    holdout_df = materialize(holdout.select_holdout_posts(site.history, site.members))
    train_df = materialize(filter_unseen(site.members, holdout_df))
    recommendations, popular_hits = run_concurrently(
        spark,
        [
            lambda: materialize(FactorModel.train(train_df, store).recommend(train_df)),
            lambda: holdout.count_hits(
                holdout.recommend_popular_posts(train_df), holdout_df
            ),
        ],
    )
    metrics = {
        "held_out": holdout_df.count(),
        "hits": holdout.count_hits(recommendations, holdout_df),
        "popular_hits": popular_hits,
    }
    with store.transaction(**metrics):
        _log.info("factor model saved at %s: %s", store.root, metrics)
    return recommendations


def stream_factor_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the archive, update the latent factors from the feed, and recommend six posts to each live user.

    ``new_user`` and ``new_post`` flag cold-start users and posts, which are absent from the archived training data.
    """
    site = SiteDataset(spark, data_dir)
    model_path = output or site.output("factors")
    archived_members = site.stored_members(None)
    model = FactorModel.train(archived_members, Store(spark, model_path))
    update_job = StreamJob(
        spark, model_path, [FactorUpdater(model, site.stored_members)]
    )
    FeedReplayer(site.narrow_feed()).run(update_job, "arrival_no")
    model.store.reload()

    recs = model.recommend(
        materialize(site.all_members.join(site.live, "user_name", "left_semi"))
    )
    for join_key, flag in (("user_name", "new_user"), ("url", "new_post")):
        recs = recs.join(
            archived_members.select(join_key).distinct().withColumn(flag, F.lit(False)),
            join_key,
            "left",
        )
    return recs.fillna(True).select(
        "user_name", "rank", "url", "score", "new_user", "new_post"
    )


def link_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each previously connected user pair co-comments again in the latest month."""
    site = SiteDataset(spark, data_dir)
    store = Store(spark, output or site.output("links"), HIGH_COMPRESSION_CODEC)
    predictions = links.predict_links(site.members_without_repeats("year_month"), store)
    _log.info(
        "link model saved at %s: area under the ROC curve %s",
        store.notes["model"],
        store.notes["area_under_roc"],
    )
    return predictions


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into at most twenty segments by the subreddits they comment in."""
    site = SiteDataset(spark, data_dir)
    return segments.segment_users(
        site.authored, Store(spark, output or site.output("segments"))
    )


def new_post_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend six posts not yet in the archive to each requested user, based only on titles."""
    site = SiteDataset(spark, data_dir)
    store = Store(spark, output or site.output("interests"))
    titles.learn_interests(site.history, store, site.requests)
    new_posts = latest_titles(site.live).join(
        site.history.select("url").distinct(), "url", "left_anti"
    )
    return titles.match_titles(store, new_posts)


def user_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 32-dimensional unit-norm embedding per connected user, with similar vectors for co-commenters."""
    site = SiteDataset(spark, data_dir)
    store = Store(spark, output or site.output("embeddings"))
    return store.save(embeddings.EMBEDDINGS, embeddings.embed_users(site.members))
