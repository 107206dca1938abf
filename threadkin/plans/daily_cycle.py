"""Daily rollover from the live layer to the batch layer, without double-counting comments."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.operators.recommend import OFFERS_PER_LAYER
from threadkin.operators.views import collect_to_arrays
from threadkin.plans.batch_layer import GRAPH, USER_LISTS, BatchLayer, is_provisional
from threadkin.streaming.live_layer import LiveLayer


def run_daily_cycle(
    live: LiveLayer, feed: DataFrame, crawled_activity: DataFrame, day: int
) -> LiveLayer:
    """Process the ``feed`` backlog, roll over, merge ``crawled_activity`` and return the new, empty live layer.

    Streamed comments count until a crawl with the same IDs replaces them. The cycle is idempotent: rerunning
    it, even after a partial crawl has been completed, produces the same layer as a single full run.
    """
    live.catch_up(feed)
    next_live = live.roll_over()
    next_live.batch.merge(crawled_activity, f"day-{day}")
    return next_live


def summarize_users(batch: BatchLayer) -> DataFrame:
    """Return each author's total and provisional comment counts, first offers, last URL and total edge weight."""
    entries = batch.read(USER_LISTS)
    aggregates = [
        entries.groupBy("user_name").agg(
            F.count("*").alias("comments"),
            F.count_if(is_provisional()).alias("provisional"),
            F.max_by("url", "position").alias("last_url"),
        ),
        collect_to_arrays(
            entries.filter(F.col("position") < OFFERS_PER_LAYER),
            ["user_name"],
            "url",
            "offers",
        ),
        batch.scan(GRAPH)
        .groupBy("user_name")
        .agg(F.sum("weight").alias("total_weight")),
    ]
    summary = reduce(
        partial(DataFrame.join, on="user_name", how="left"), aggregates
    ).fillna({"total_weight": 0})
    return summary.select(
        "user_name", "comments", "provisional", "offers", "last_url", "total_weight"
    )
