"""Implicit-feedback ALS model: user and post factor vectors, and recommendations based on them."""

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.learning.best_products import top_k_unseen_posts
from threadkin.operators.graph import PAGE_SIZE
from threadkin.operators.joins import HotKeys
from threadkin.operators.ranking import latest_per_key, number_rows
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store, Table

USER_VECTORS = Table(
    "user_vectors",
    "user_name string, vector array<float>, version bigint",
    ("user_name",),
    partial(latest_per_key, key=["user_name"], version=["version"]),
)
POST_VECTORS = Table(
    "post_vectors",
    "url string, vector array<float>, version bigint",
    ("url",),
    partial(latest_per_key, key=["url"], version=["version"]),
)

# Target number of vectors per QR-compressed chunk when solving for a hot user or post.
_VECTORS_PER_CHUNK = 2000

# Scale of initial vectors. Small enough that a new user barely affects a post that has any known users.
_STARTING_SCALE = 0.01


@dataclass(frozen=True)
class AlsConfig:
    """ALS hyperparameters. ``confidence`` (alpha) is the extra weight given to observed interactions."""

    rank: int = 32
    confidence: float = 40.0
    regularization: float = 3.0
    iterations: int = 5
    seed: int = 1


class FactorModel:
    """Matrix factorization model backed by the user and post vector tables in a store."""

    def __init__(self, store: Store):
        self.store = store
        self.training = AlsConfig(**store.notes.get("training", {}))

    @classmethod
    def train(
        cls, members: DataFrame, store: Store, training: AlsConfig = AlsConfig()
    ) -> "FactorModel":
        """Fit ALS on materialized ``members`` and save the model. No vectors are written if the input is empty."""
        spark = store.spark
        if members.isEmpty():
            return cls(store)
        id_columns = [("user_name", "user_no"), ("url", "post_no")]
        users, posts = run_concurrently(
            spark, [partial(_assign_dense_ids, members, *cols) for cols in id_columns]
        )
        interactions = materialize(
            members.join(users, "user_name")
            .join(posts, "url")
            .select("user_no", "post_no")
        )
        als = ALS(
            rank=training.rank,
            alpha=training.confidence,
            regParam=training.regularization,
            maxIter=training.iterations,
            seed=training.seed,
            implicitPrefs=True,
            userCol="user_no",
            itemCol="post_no",
        ).setNumBlocks(spark.sparkContext.defaultParallelism)
        model = als.fit(interactions.withColumn("rating", F.lit(1.0)))

        def save_factors(
            table: Table, factors: DataFrame, id_map: DataFrame, number: str
        ) -> None:
            store.replace(
                table,
                factors.toDF(number, "vector")
                .join(id_map, number)
                .withColumn("version", F.lit(0)),
            )

        writers = [
            partial(save_factors, USER_VECTORS, model.userFactors, users, "user_no"),
            partial(save_factors, POST_VECTORS, model.itemFactors, posts, "post_no"),
        ]
        with store.transaction(training=asdict(training)):
            run_concurrently(spark, writers)
        return cls(store)

    def recommend(self, members: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
        """Return the top ``k`` unseen posts by dot product for each user in ``members``."""
        users = self.store.read(USER_VECTORS).join(members, "user_name", "left_semi")
        return top_k_unseen_posts(
            materialize(users), self.store.read(POST_VECTORS), members, k
        )

    def gram_matrix(self, table: Table) -> np.ndarray:
        """Compute the ``rank`` x ``rank`` Gram matrix (sum of outer products) of a table's vectors."""
        rank = self.training.rank
        entries = self.store.read(table).select(
            F.posexplode("vector").alias("axis", "x"), "vector"
        )
        sums = entries.groupBy("axis").agg(
            *[F.expr(f"sum(double(x) * vector[{axis}])") for axis in range(rank)]
        )
        return np.array(
            [row[1:] for row in sums.orderBy("axis").take(rank)]
            or np.zeros((rank, rank))
        )

    def starting_vector(self, name: str) -> Column:
        """Build a deterministic pseudorandom vector for a cold-start user, similar to ALS initialization."""
        axes = F.sequence(F.lit(1), F.lit(self.training.rank))
        components = F.transform(
            axes, lambda axis: F.hash(name, axis) / 2**31 * _STARTING_SCALE
        )
        return components.cast("array<float>")

    def solve(self, interactions: DataFrame, key: str, gram: np.ndarray) -> DataFrame:
        """Run one ALS half-step: solve for each ``key``'s vector given the vectors in its ``interactions``.

        Each vector is shuffled once. Vectors for hot keys are split into chunks, and QR decomposition reduces each
        chunk to a square matrix with the same normal equations. Appending a 1 to each vector tracks the sum and count.
        """
        rank = self.training.rank
        confidence = self.training.confidence
        regularization = self.training.regularization

        def compress_chunk(flat: np.ndarray) -> np.ndarray:
            matrix = flat.reshape(-1, rank + 1)
            return (
                np.linalg.qr(matrix, mode="r").ravel()
                if len(matrix) > rank + 1
                else flat
            )

        def solve_normal_equations(flat: np.ndarray) -> np.ndarray:
            matrix = flat.reshape(-1, rank + 1)
            moments = matrix.T @ matrix
            system = (
                gram
                + confidence * moments[:rank, :rank]
                + regularization * moments[rank, rank] * np.eye(rank)
            )
            return np.linalg.solve(
                system, (1 + confidence) * moments[rank, :rank]
            ).astype("float32")

        compress_udf = F.pandas_udf(
            lambda series: series.map(compress_chunk), "array<double>"
        )
        solve_udf = F.pandas_udf(
            lambda series: series.map(solve_normal_equations), "array<float>"
        )

        def stack_vectors(df: DataFrame, *group_cols: str) -> DataFrame:
            flat = F.flatten(
                F.collect_list(
                    F.array_append(F.col("vector").cast("array<double>"), 1.0)
                )
            )
            return (
                df.repartition(*group_cols).groupBy(*group_cols).agg(flat.alias("flat"))
            )

        interactions = interactions.withColumn("key_hash", F.xxhash64(key))
        chunk_counts = interactions.groupBy("key_hash").agg(
            F.ceil(F.count("*") / _VECTORS_PER_CHUNK).alias("chunks")
        )
        if hot_keys := HotKeys(chunk_counts.where("chunks > 1")):
            salted = hot_keys.mark(interactions).withColumn(
                "chunk", F.pmod(F.xxhash64("url", "user_name"), "chunks")
            )
            compressed = stack_vectors(salted.where("chunks > 1"), key, "chunk").select(
                key, compress_udf("flat").alias("flat")
            )
            hot_key_matrices = compressed.groupBy(key).agg(
                F.flatten(F.collect_list("flat"))
            )
            matrices = stack_vectors(salted.where("chunks = 1"), key).union(
                hot_key_matrices
            )
        else:
            matrices = stack_vectors(interactions, key)
        return matrices.select(key, solve_udf("flat").alias("vector"))


def _assign_dense_ids(members: DataFrame, name: str, number: str) -> DataFrame:
    """Assign consecutive IDs to the distinct values of column ``name``, since ALS requires 32-bit integer IDs."""
    id_map = number_rows(members.select(name).distinct(), [], [name], number)
    return materialize(id_map.withColumn(number, F.col(number).cast("int")))
