"""Monthly graph churn: edges added, retained or lost relative to the previous calendar month."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadkin.functions.times import month_number
from threadkin.operators.crowds import LargePostSplit
from threadkin.operators.graph import co_comment_edges

_MONTH_LABEL_LENGTH = len("YYYY_MM")


def compute_edge_churn(monthly_members_df: DataFrame) -> DataFrame:
    """Return total ``edges`` and the ``kept``, ``added`` and ``lost`` counts for each month that has members.

    User pairs that share a large post are counted in aggregate by bitmask; only the remaining pairs are enumerated.
    """
    # Prefix the URL with the month so that a post has a distinct key in each month.
    members_df = monthly_members_df.select(
        month_number("year_month").alias("month"),
        F.concat("year_month", "url").alias("url"),
        "user_name",
    )
    monthly_counts_df = _count_monthly_edges(LargePostSplit(members_df))
    current_and_next_expr = "stack(2, month, edges, kept, 0L, month + 1, 0L, kept_next, edges) AS (month, edges, kept, previous)"
    return (
        monthly_members_df.select(
            "year_month", month_number("year_month").alias("month")
        )
        .distinct()
        .join(monthly_counts_df.selectExpr(current_and_next_expr), "month", "left")
        .groupBy("year_month")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("edges", "kept", "previous")
            ]
        )
        .selectExpr(
            "year_month",
            "edges",
            "kept",
            "edges - kept AS added",
            "previous - kept AS lost",
        )
    )


def _count_monthly_edges(split: LargePostSplit) -> DataFrame:
    """Count each month's ``edges`` and those ``kept`` from the previous month.

    ``kept_next`` counts ordinary edges that are retained through a large post in the following month.
    """
    month, month_masks = F.col("month"), Counter()
    for url, bit in split.bits.items():
        month_masks[url[:_MONTH_LABEL_LENGTH]] += bit
    entries = [
        F.struct(month_number(F.lit(label)), F.lit(mask).cast("bigint"))
        for label, mask in month_masks.items()
    ]
    mask_by_month = F.map_from_entries(F.array(*entries))

    def shares_large_post(month_offset: int) -> Column:
        mask = F.zeroifnull(mask_by_month[month + month_offset])
        return F.col("common").bitwiseAND(mask) != 0 if split.bits else F.lit(False)

    in_previous_month = (
        F.lag("month").over(Window.partitionBy("user1", "user2").orderBy("month"))
        == month - 1
    )
    pair_counts_df = (
        co_comment_edges(split.ordinary, ["month"], split.carried)
        .withColumn("common", F.expr("crowds1 & crowds2") if split.bits else F.lit(0))
        .filter(~shares_large_post(0))
        .select(
            "month",
            F.lit(1),
            in_previous_month | shares_large_post(-1),
            shares_large_post(+1),
        )
    )
    if split.bits:
        mask_counts_df = (
            split.mask_pairs()
            .groupBy("common")
            .agg(F.expr("sum(users * others) DIV 2 AS pairs"))
        )
        monthly_df = mask_counts_df.withColumn(
            "month", F.explode(F.map_keys(mask_by_month))
        ).filter(shares_large_post(0))
        pair_counts_df = pair_counts_df.union(
            monthly_df.select("month", "pairs", shares_large_post(-1), F.lit(False))
        )
    return (
        pair_counts_df.toDF("month", "pairs", "kept", "kept_next")
        .groupBy("month")
        .agg(
            F.sum("pairs").alias("edges"),
            *[F.expr(f"sum(if({c}, pairs, 0)) AS {c}") for c in ("kept", "kept_next")],
        )
    )
