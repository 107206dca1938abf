"""Exact maximum inner product search for each user's top unseen posts, without scoring every pair.

An inner product is bounded by the product of the two norms (Teflioudi, Gemulla and Mykytiuk, 2015). Posts are
therefore sorted by descending norm into blocks, which are grouped into partitions (``shelf``). A user's search stops
when the next block's upper bound is below their threshold (``floor``), the k-th best score so far. Each task handles
one partition and one bucket of users (``band``), so a user is shuffled once per unpruned partition. The result equals
a full ranking; how much is pruned depends on how much the norms vary.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from threadkin import settings
from threadkin.functions.vectors import dot
from threadkin.operators.joins import lookup_join
from threadkin.operators.ranking import number_rows, top_per_group
from threadkin.storage.scratch import materialize

# Maximum number of blocks per post partition.
_MAX_BOXES = 256

# Users per matrix multiplication batch, and the target maximum per bucket sharing one replica of a partition.
_USERS_PER_STEP = 1024
_USERS_PER_BAND = 65_536

# Tolerance for float32 rounding error in an inner product, relative to the product of the norms.
_SLACK = 1e-4

_BEST_FIRST = ("score desc", "url")
_SCORES = "user_name string, url string, score double"


def top_k_unseen_posts(
    users: DataFrame, posts: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unseen posts by ``vector`` inner product: ``user_name``, ``rank``, ``url``, ``score``."""
    spark = users.sparkSession
    block_size = settings.TILE_ROWS.of(spark)
    norm = F.sqrt(dot("vector", "vector"))
    ranked_posts = number_rows(
        posts.select("url", "vector", norm.alias("length")),
        [],
        ["length desc", "url"],
        "post_no",
    )
    posts = materialize(
        ranked_posts.withColumn(
            "shelf", F.expr(f"int(post_no DIV {block_size * _MAX_BOXES})")
        )
    )
    max_norms = [
        value
        for _, value in sorted(posts.groupBy("shelf").agg(F.max("length")).collect())
    ]
    if not max_norms:
        return spark.createDataFrame(
            [], "user_name string, rank bigint, url string, score double"
        )
    seen = lookup_join(seen, posts.select("url", "shelf", "post_no"), "url").groupBy(
        "user_name", "shelf"
    )
    seen = materialize(seen.agg(F.collect_list("post_no").alias("seen")))

    def search(queries: DataFrame) -> DataFrame:
        return _top_k_per_partition(queries, seen, posts, block_size, k)

    def select_top_k(scored: DataFrame) -> DataFrame:
        return top_per_group(scored, ["user_name"], _BEST_FIRST, k).select(
            "user_name", "rank", "url", "score"
        )

    users = users.select("user_name", "vector")
    initial_top_k = select_top_k(
        search(users.withColumns({"floor": F.lit(-np.inf), "shelf": F.lit(0)}))
    )
    if len(max_norms) == 1:
        return initial_top_k

    initial_top_k = materialize(initial_top_k)
    thresholds = initial_top_k.where(F.col("rank") == k).selectExpr(
        "user_name", "score AS floor"
    )
    query_users = (
        users.withColumn("length", norm)
        .join(thresholds, "user_name", "left")
        .fillna({"floor": -np.inf})
    )
    all_queries = materialize(query_users).select(
        "*", F.posexplode(F.lit(max_norms)).alias("shelf", "longest")
    )
    remaining_queries = all_queries.where(
        f"shelf > 0 AND length * longest * {1 + _SLACK} >= floor"
    ).drop("length", "longest")
    return select_top_k(
        initial_top_k.drop("rank").unionByName(search(remaining_queries))
    )


def _top_k_per_partition(
    queries: DataFrame, seen: DataFrame, posts: DataFrame, block_size: int, k: int
) -> DataFrame:
    """Run each post partition's queries, replicating the partition across user buckets with one task per bucket."""
    spark = queries.sparkSession
    query_counts = dict(queries.groupBy("shelf").count().collect())
    if not query_counts:
        return spark.createDataFrame([], _SCORES)
    queries_per_core = -(
        -sum(query_counts.values()) // spark.sparkContext.defaultParallelism
    )
    bucket_size = min(max(queries_per_core, _USERS_PER_STEP), _USERS_PER_BAND)
    partition_ids = list(query_counts)
    bucket_counts = [-(-count // bucket_size) for count in query_counts.values()]
    *task_offsets, num_tasks = accumulate(bucket_counts, initial=0)

    def lookup_by_partition(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(partition_ids), F.lit(values))[F.col("shelf")]

    def group_by_task(df: DataFrame, bucket: Column) -> GroupedData:
        assigned = df.withColumn("band", bucket).withColumn(
            "task", lookup_by_partition(task_offsets) + F.col("band")
        )
        return (
            assigned.drop("shelf", "band")
            .repartitionById(num_tasks, "task")
            .groupBy("task")
        )

    users = group_by_task(
        queries.join(seen, ["user_name", "shelf"], "left"),
        F.pmod(F.hash("user_name"), lookup_by_partition(bucket_counts)),
    )
    replicas = group_by_task(
        posts.where(F.col("shelf").isin(partition_ids)),
        F.explode(F.sequence(F.lit(0), lookup_by_partition(bucket_counts) - 1)),
    )
    return users.cogroup(replicas).applyInPandas(
        lambda bucket, shelf: _search_partition(bucket, shelf, block_size, k), _SCORES
    )


def _search_partition(
    users: pd.DataFrame, shelf: pd.DataFrame, block_size: int, k: int
) -> pd.DataFrame:
    """Return each user's top ``k`` unseen posts in one partition, dropping scores below the user's ``floor``."""
    if users.empty:
        return pd.DataFrame()
    # Index posts in URL order so that ties are broken by URL.
    shelf = shelf.sort_values("url", ignore_index=True)
    urls = shelf["url"].to_numpy()
    post_nos = shelf["post_no"].to_numpy()
    blocks = [
        (
            block_id,
            block.index.to_numpy(),
            np.stack(block["vector"].tolist()).T.copy(),
            block["length"].max(),
        )
        for block_id, block in shelf.groupby(post_nos // block_size)
    ]
    index_by_post_no = pd.Series(shelf.index, post_nos)
    results = []
    for start in range(0, len(users), _USERS_PER_STEP):
        batch = users.iloc[start : start + _USERS_PER_STEP].reset_index(drop=True)
        seen = batch["seen"].explode().dropna().astype("int64").sort_values()
        seen = np.array(
            [seen // block_size, seen.index, index_by_post_no.loc[seen]], "int64"
        )
        thresholds = batch["floor"].to_numpy()
        scores, posts = _top_k_in_blocks(
            np.stack(batch["vector"].tolist()).astype(np.float64),
            thresholds,
            seen,
            blocks,
            k,
        )
        user_idx, rank_idx = np.nonzero(
            (scores >= thresholds[:, None]) & (scores > -np.inf)
        )
        names = batch["user_name"].to_numpy()[user_idx]
        results.append(
            pd.DataFrame(
                {
                    "user_name": names,
                    "url": urls[posts[user_idx, rank_idx]],
                    "score": scores[user_idx, rank_idx],
                }
            )
        )
    return pd.concat(results)


def _top_k_in_blocks(
    vectors: np.ndarray,
    thresholds: np.ndarray,
    seen: np.ndarray,
    blocks: list[tuple],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's top ``k`` scores and post indices. The rows of ``seen`` are block (sorted), user and post."""
    norms = np.linalg.norm(vectors, axis=1)
    norms[norms == 0] = 1
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)
    scaled_thresholds = thresholds / norms
    top_scores = np.full((len(vectors), k), -np.inf)
    top_posts = np.zeros((len(vectors), k), "int64")
    active_idx = np.arange(len(vectors))
    for block_id, posts, matrix, max_norm in blocks:
        active_idx = active_idx[
            scaled_thresholds[active_idx] <= max_norm * (1 + _SLACK)
        ]
        if not len(active_idx):
            break
        # Use float32 only to find users whose top k could improve in this block, then rescore them in float64.
        rescore_idx = active_idx[
            (unit_vectors[active_idx] @ matrix).max(axis=1) + max_norm * _SLACK
            >= scaled_thresholds[active_idx]
        ]
        scores = vectors[rescore_idx] @ matrix
        rows = np.arange(len(rescore_idx))
        _, seen_users, seen_posts = seen[
            :, slice(*np.searchsorted(seen[0], [block_id, block_id + 1]))
        ]
        mask = np.isin(seen_users, rescore_idx)
        scores[
            np.searchsorted(rescore_idx, seen_users[mask]),
            np.searchsorted(posts, seen_posts[mask]),
        ] = -np.inf

        candidate_scores = [top_scores[rescore_idx]]
        candidate_posts = [top_posts[rescore_idx]]
        for _ in range(k):
            best_cols = scores.argmax(axis=1)
            candidate_scores.append(scores[rows, best_cols])
            candidate_posts.append(posts[best_cols])
            scores[rows, best_cols] = -np.inf
        candidate_scores = np.column_stack(candidate_scores)
        candidate_posts = np.column_stack(candidate_posts)
        take_top_k = partial(
            np.take_along_axis,
            indices=np.lexsort((candidate_posts, -candidate_scores))[:, :k],
            axis=1,
        )
        top_scores[rescore_idx], top_posts[rescore_idx] = take_top_k(
            candidate_scores
        ), take_top_k(candidate_posts)
        scaled_thresholds[rescore_idx] = (
            np.maximum(thresholds[rescore_idx], top_scores[rescore_idx, -1])
            / norms[rescore_idx]
        )
    return top_scores, top_posts
