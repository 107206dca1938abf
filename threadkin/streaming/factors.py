"""Streaming step that incrementally updates a factor model, so new users and posts need not wait for retraining."""

from pyspark.sql import functions as F

from threadkin.learning.factors import POST_VECTORS, USER_VECTORS, FactorModel
from threadkin.operators.joins import build_key_filter, lookup_join
from threadkin.storage.scratch import checkpoint
from threadkin.streaming.edges import update_member_history
from threadkin.streaming.job import HistoryReader, MicroBatch


class FactorUpdater:
    """Recomputes the factor vectors for the posts, then the users, in each micro-batch.

    Run it in a job at the model's own location, so that the new vectors are upserted into the model.
    The Gram matrices are computed once at job start, since updating a few vectors barely changes them.
    Cold-start users are initialized with a random vector, so every post and user gets a vector.
    """

    def __init__(self, model: FactorModel, history: HistoryReader):
        self._model = model
        self._history = history
        self._user_gram = model.gram_matrix(USER_VECTORS)
        self._post_gram = model.gram_matrix(POST_VECTORS)

    def __call__(self, batch: MicroBatch) -> None:
        read_members = update_member_history(self._history, batch)
        version = F.lit(batch.version)

        post_users = checkpoint(
            read_members(batch.on_posts).select("url", "user_name").distinct()
        )
        member_vectors = lookup_join(
            post_users,
            batch.read(USER_VECTORS, build_key_filter(post_users, "user_name")),
            "user_name",
            "left",
        )
        member_vectors = member_vectors.withColumn(
            "vector", F.coalesce("vector", self._model.starting_vector("user_name"))
        )
        post_vectors = checkpoint(
            self._model.solve(
                checkpoint(member_vectors), "url", self._user_gram
            ).withColumn("version", version)
        )
        batch.append(POST_VECTORS, post_vectors)

        user_posts = checkpoint(
            read_members(batch.on_users).select("url", "user_name").distinct()
        )
        latest_post_vectors = POST_VECTORS.fold(
            batch.read(POST_VECTORS, build_key_filter(user_posts, "url")).unionByName(
                post_vectors
            )
        )
        user_vectors = self._model.solve(
            checkpoint(lookup_join(user_posts, latest_post_vectors, "url")),
            "user_name",
            self._post_gram,
        )
        batch.append(USER_VECTORS, user_vectors.withColumn("version", version))
