"""User segmentation: cluster users by the subreddits they comment in."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadkin.operators.joins import lookup_join
from threadkin.operators.ranking import number_rows
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store, Table

SEGMENT_PROFILES = Table(
    "segment_profiles",
    "segment bigint, users bigint, subreddit_id string, mean_share double",
)


def segment_users(
    comments: DataFrame, store: Store, num_segments: int = 20, seed: int = 1
) -> DataFrame:
    """Return each user's k-means ``segment`` and squared ``distance`` to its centroid.

    A user's features are a sparse vector of the share of their distinct comments in each subreddit.
    Centroids are saved to ``SEGMENT_PROFILES``.
    """
    valid_comments = comments.filter(F.col("subreddit_id").isNotNull())
    counts = valid_comments.groupBy("user_name", "subreddit_id").agg(
        F.count_distinct("id").alias("ids")
    )
    shares = materialize(
        counts.withColumn(
            "share", F.col("ids") / F.sum("ids").over(Window.partitionBy("user_name"))
        )
    )
    assignments = materialize(_assign_clusters(shares, num_segments, seed))

    shares = shares.join(assignments, "user_name")
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("users"))
    sums = shares.groupBy("segment", "subreddit_id").agg(F.sum("share").alias("total"))
    centroids = store.save(
        SEGMENT_PROFILES,
        sums.join(sizes, "segment").withColumn("mean_share", F.expr("total / users")),
    )

    # Expand |x - m|^2 as |m|^2 plus one term per subreddit the user commented in, to avoid building dense vectors.
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(mean_share * mean_share) AS mean_length")
    )
    user_terms = (
        lookup_join(shares, centroids, ["segment", "subreddit_id"])
        .groupBy("user_name", "segment")
        .agg(F.expr("sum(share * (share - 2 * mean_share)) AS own_terms"))
    )
    return user_terms.join(squared_norms, "segment").selectExpr(
        "user_name", "segment", "greatest(mean_length + own_terms, 0D) AS distance"
    )


def _assign_clusters(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    subreddit_index = number_rows(
        shares.select("subreddit_id").distinct(), [], ["subreddit_id"], "axis"
    )
    num_features = subreddit_index.count()
    if not num_features:
        return shares.selectExpr("user_name", "0L AS segment")
    entries = F.sort_array(F.collect_list(F.struct("axis", "share"))).alias("entries")
    user_entries = (
        shares.join(subreddit_index, "subreddit_id").groupBy("user_name").agg(entries)
    )
    profiles = materialize(
        user_entries.select(
            "user_name",
            _sparse_vector(num_features, "entries.axis", "entries.share").alias(
                "features"
            ),
        )
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-6).fit(profiles)
    return model.transform(profiles).selectExpr(
        "user_name", "bigint(prediction) AS segment"
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build an MLlib sparse vector column via JSON, since Spark has no built-in function to construct one."""
    vector_struct = F.expr(
        f"named_struct('vector', named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values}))"
    )
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
