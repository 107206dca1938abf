"""Load the batch layer into the wide-column store and the key-value cache that the front end reads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.names import edge_cache_value
from threadkin.operators.graph import get_top_neighbors
from threadkin.operators.views import collect_to_arrays
from threadkin.plans import batch_layer as batch
from threadkin.plans.batch_layer import BatchLayer
from threadkin.sinks.serving import Destination, Folder, ServingTable

_COMMENT_COLUMNS = "user_name string, created_ms bigint, url string, subreddit string, title string, year_month string, body string"

USER_POSTS = ServingTable("user_posts", _COMMENT_COLUMNS, ("user_name", "created_ms"))
POST_USERS = ServingTable("post_users", _COMMENT_COLUMNS, ("url", "user_name"))
POST_DETAILS = ServingTable(
    "post_details", "url string, title string, body string", ("url",)
)
# The weight is excluded from the primary key; otherwise, updating it would leave a stale row behind.
EDGES = ServingTable("edges", batch.ADJACENCY_COLUMNS, ("user_name", "neighbor"))
TOP_NEIGHBORS = ServingTable(
    "top_neighbors", f"{batch.ADJACENCY_COLUMNS}, rank bigint", ("user_name", "rank")
)
WIDE_TABLES = (USER_POSTS, POST_USERS, POST_DETAILS, EDGES, TOP_NEIGHBORS)

CACHE = ServingTable("cache", "key string, value string", ("key",))

# Maximum number of list entries per cache value.
PAGE_ENTRIES = 1000

# The batch tables that an export reads.
SOURCES = (
    batch.MEMBERS,
    batch.GRAPH,
    batch.STRONGEST_NEIGHBOR,
    batch.USER_POSTS,
    batch.POST_USERS,
    batch.POST_DETAILS,
    batch.USER_LISTS,
    batch.POST_LISTS,
)


def export_batch_layer(
    layer: BatchLayer, wide_store: Destination, cache: Destination
) -> None:
    """Upsert the views and the graph into ``wide_store``, and the lists and strongest neighbors into ``cache``.

    Cache keys are ``posts:<page>:<user>``, ``users:<page>:<url>`` and ``neighbor:<user>``. Lists are
    overwritten page by page rather than appended to, which bounds value size and makes retries idempotent.

    Keys removed from the layer by withdrawal or expiry are no longer served.
    """
    graph = layer.read(batch.GRAPH)
    sources = {
        USER_POSTS: layer.read(batch.USER_POSTS),
        POST_USERS: layer.read(batch.POST_USERS),
        POST_DETAILS: layer.read(batch.POST_DETAILS),
        EDGES: graph,
        TOP_NEIGHBORS: get_top_neighbors(graph),
    }
    wide_store.synchronize(
        {table: df.select(*table.names) for table, df in sources.items()}
    )

    strongest_neighbors = layer.read(batch.STRONGEST_NEIGHBOR).select(
        F.concat(F.lit("neighbor:"), "user_name"),
        edge_cache_value("weight", "neighbor"),
    )
    list_pages = _build_cache_pages(
        layer.read(batch.USER_LISTS), "posts", "user_name", "url"
    ).union(
        _build_cache_pages(layer.read(batch.POST_LISTS), "users", "url", "user_name")
    )
    cache.synchronize({CACHE: list_pages.union(strongest_neighbors)})


def build_create_statements(keyspace: str) -> list[str]:
    """Return the CQL ``CREATE TABLE`` statements for the wide-column tables."""
    return [
        f"CREATE TABLE IF NOT EXISTS {keyspace}.{table.name} "
        f"({table.columns.replace(' string', ' text')}, PRIMARY KEY ({', '.join(table.key)}));"
        for table in WIDE_TABLES
    ]


def build_load_report(wide_store: Folder, cache: Folder) -> DataFrame:
    """Read back each loaded table and report its row count, partition count and largest partition's row count."""

    def compute_stats(store_name: str, sink: Folder, table: ServingTable) -> DataFrame:
        return (
            sink.read(table)
            .groupBy(table.key[0])
            .count()
            .agg(
                F.lit(store_name).alias("store"),
                F.lit(table.name).alias("table_name"),
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.count("*").alias("partitions"),
                F.zeroifnull(F.max("count")).alias("largest_partition"),
            )
        )

    return reduce(
        DataFrame.union,
        [compute_stats("wide", wide_store, table) for table in WIDE_TABLES],
        compute_stats("cache", cache, CACHE),
    )


def _build_cache_pages(
    entries: DataFrame, prefix: str, owner_col: str, item_col: str
) -> DataFrame:
    paginated = entries.withColumn("page", F.expr(f"position DIV {PAGE_ENTRIES}"))
    pages = collect_to_arrays(paginated, [owner_col, "page"], item_col, "items")
    return pages.select(
        F.concat_ws(":", F.lit(prefix), "page", owner_col).alias("key"),
        F.to_json("items").alias("value"),
    )
