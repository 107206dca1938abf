"""Deterministic sampling from a small pool. Sampling is hash-based, so retries and reruns give the same result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.storage.scratch import materialize

# Number of leading submissions used as substitute posts for an archive that has none.
POST_POOL_SIZE = 3001


def sample_from_pool(
    rows: DataFrame,
    candidates: DataFrame,
    order: Sequence[Column | str],
    pool_size: int,
    seed: Sequence[str],
) -> DataFrame:
    """Join each row to one candidate sampled from the first ``pool_size`` candidates in ``order``.

    Sampling is uniform, with replacement, and depends only on the row's ``seed`` columns. The pool is
    broadcast, and ``pool_size`` bounds its size. The result is empty if there are no candidates.
    """
    top_candidates = candidates.orderBy(*order).limit(pool_size)
    entries = top_candidates.agg(
        F.sort_array(F.collect_list(F.struct(*candidates.columns))).alias("entries")
    )
    pool = materialize(
        entries.select(F.posexplode("entries").alias("_ticket", "entry")).select(
            "_ticket", "entry.*"
        )
    )
    pool_index = F.pmod(F.xxhash64(*seed), F.lit(max(pool.count(), 1)))
    return (
        rows.withColumn("_ticket", pool_index)
        .join(F.broadcast(pool), "_ticket")
        .drop("_ticket")
    )


def assign_posts(
    comments: DataFrame, submissions: DataFrame, pool_size: int = POST_POOL_SIZE
) -> DataFrame:
    """Add the ``pool_no``, ``title`` and ``url`` of a sampled post to each comment, seeded by the comment's id."""
    posts = submissions.select("pool_no", "title", "url")
    return sample_from_pool(
        comments,
        posts,
        [F.asc_nulls_last("pool_no"), "url", "title"],
        pool_size,
        seed=["id"],
    )
