"""Skew-safe top-k, last-write-wins deduplication and running totals. No group is shuffled whole to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadkin.functions.columns import descending, sort_keys
from threadkin.storage.scratch import checkpoint

_POSITIONS_PER_CHUNK = 10_000


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys(order)))
    return (
        rows.withColumn(rank, row_number)
        .filter(F.col(rank) <= k)
        .withColumn(rank, F.col(rank).cast("bigint"))
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``."""
    return top_per_group(rows, key, order, 1, rank="_place").drop("_place")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version`` columns (upsert semantics)."""
    return first_per_key(rows, key, descending(version))


def sum_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, dropping keys whose sums are all zero."""
    value_cols = [name for name in rows.columns if name not in key]
    totals = rows.groupBy(*key).agg(*[F.sum(name).alias(name) for name in value_cols])
    return totals.filter(" OR ".join(f"{name} != 0" for name in value_cols))


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a per-group running total for each named amount, including the current row.

    Rows are range-partitioned evenly, so a hot group spans many tasks. Each partition is summed
    independently, then offset by the group's total from preceding partitions. ``by`` must not be null.
    """
    # Appending the input partition ID to the key lets many identical rows span several ranges.
    repartitioned = rows.withColumn(
        "_range", F.spark_partition_id()
    ).repartitionByRange(*by, *sort_keys(order), "_range")
    # Checkpoint so that both uses below see the same sampled range boundaries.
    ranges = checkpoint(repartitioned.withColumn("_range", F.spark_partition_id()))

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy(*by, "_range")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *by,
            "_range",
            *[F.sum(name).over(preceding_window).alias(f"_{name}") for name in amounts],
        )
        .dropna()
    )

    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*sort_keys(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(amount).over(running_window) + F.coalesce(f"_{name}", F.lit(0))).alias(
            name
        )
        for name, amount in amounts.items()
    ]
    # Only a range's first group can start in an earlier range, so ``offsets`` has at most one row per range.
    return ranges.join(F.broadcast(offsets), [*by, "_range"], "left").select(
        *rows.columns, *totals
    )


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers within each group, regardless of group size."""
    return with_running_totals(rows, by, order, **{output_col: F.lit(1)}).withColumn(
        output_col, F.col(output_col) + (start - 1)
    )


def join_first_entries(
    rows: DataFrame,
    limit: Column,
    entries: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Join each row to the first ``limit`` entries of its group. ``limit`` must be at least 1.

    The entry position is part of the join key, so rows never fan out over the rest of a large group.
    """
    # Generate positions in chunks so that a large limit never produces a single huge array.
    chunks = rows.withColumn(
        "_place", F.explode(F.sequence(F.lit(1), limit, F.lit(_POSITIONS_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("_place") + _POSITIONS_PER_CHUNK - 1, limit)
    positions = chunks.withColumn("_place", F.explode(F.sequence("_place", chunk_end)))
    numbered = number_rows(entries, by, order, "_place", start=1)
    return positions.join(numbered, ["_place", *by]).drop("_place")
