"""Streaming step that syncs live weights, titles and lists to the front end's serving cache.

| ``table_name``     | ``row_key`` | ``item_key`` | ``value``              |
|--------------------|-------------|--------------|------------------------|
| ``live_weight``    | user        | neighbor     | live edge weight       |
| ``live_title``     | url         | empty        | latest post title      |
| ``live_user_list`` | user        | position     | the url commented on   |
| ``live_post_list`` | url         | position     | the user who commented |
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.functions.columns import as_column
from threadkin.operators.graph import edges_to_adjacency
from threadkin.operators.joins import build_key_filter
from threadkin.sinks.serving import Destination, ServingTable
from threadkin.streaming.edges import GRAPH
from threadkin.streaming.job import MicroBatch
from threadkin.streaming.views import LISTS, TITLES

LIVE_CACHE = ServingTable(
    "live_cache",
    "table_name string, row_key string, item_key string, value string",
    ("row_key", "table_name", "item_key"),
)


def export_changes(cache: Destination, batch: MicroBatch) -> None:
    """Upsert the cache entries changed by earlier steps.

    Values are totals and positions, never increments, and are written before the micro-batch commits.
    The write is therefore idempotent if the micro-batch is replayed after a crash.
    """
    edge_deltas = batch.appended(GRAPH)
    stored_edges = batch.read(GRAPH, build_key_filter(edge_deltas, "user1")).join(
        edge_deltas, ["user1", "user2"], "left_semi"
    )
    weights = edges_to_adjacency(GRAPH.fold(stored_edges.unionByName(edge_deltas)))
    titles = TITLES.fold(
        batch.read(TITLES, batch.on_posts).unionByName(batch.appended(TITLES))
    )
    lists = batch.appended(LISTS)
    entries = [
        _to_cache_entries(weights, "live_weight", "user_name", "neighbor", "weight"),
        _to_cache_entries(titles, "live_title", "url", F.lit(""), "title"),
        _to_cache_entries(lists, "live_user_list", "user_name", "user_position", "url"),
        _to_cache_entries(lists, "live_post_list", "url", "post_position", "user_name"),
    ]
    cache.upsert({LIVE_CACHE: reduce(DataFrame.union, entries)})


def lookup_cache_entries(cache: Destination, key: str) -> DataFrame:
    """Return the entries for a row key: a user's live weights and posts, or a URL's title and users."""
    return cache.read(LIVE_CACHE).filter(F.col("row_key") == key)


def _to_cache_entries(
    df: DataFrame, table_name: str, *key_value_columns: Column | str
) -> DataFrame:
    string_columns = [as_column(column).cast("string") for column in key_value_columns]
    return df.select(F.lit(table_name), *string_columns).toDF(*LIVE_CACHE.names)
