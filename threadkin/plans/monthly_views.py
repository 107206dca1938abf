"""Views and graphs computed per month, so that recent partitions can be rebuilt independently."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.operators import views
from threadkin.operators.activity import filter_since_month, filter_valid_timestamps
from threadkin.operators.graph import adjacency_to_edges
from threadkin.plans import batch_layer
from threadkin.storage.store import HIGH_COMPRESSION_CODEC, Store, Table

ACTIVITY = batch_layer.ACTIVITY
USER_POSTS = replace(batch_layer.USER_POSTS, fold=None)
POST_USERS = replace(batch_layer.POST_USERS, fold=None, by_month=True)
GRAPH = replace(batch_layer.MONTHLY_GRAPH, fold=None)

_PARTITION_COLUMNS = ["year_month"]


class MonthlyViews:
    """Activity, posts by user, users by post and the graph, all partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path, HIGH_COMPRESSION_CODEC)

    def refresh(
        self, activity: DataFrame, from_month: str | None = None
    ) -> "MonthlyViews":
        """Rebuild all partitions, or only those from ``from_month`` (``YYYY_MM``) onward, in a single commit.

        Earlier partitions are neither read nor modified.
        """
        df = filter_valid_timestamps(
            activity if from_month is None else filter_since_month(activity, from_month)
        )
        write = partial(self.store.replace, from_month=from_month)
        with self.store.transaction():
            write(ACTIVITY, df)
            stored = self.store.read(ACTIVITY)
            df = views.with_created_ms(
                stored if from_month is None else filter_since_month(stored, from_month)
            )
            # Range partitioning for storage also co-locates each key's rows, so the text columns are shuffled once.
            by_user, by_post = (
                df.repartitionByRange(*_PARTITION_COLUMNS, *view.order)
                for view in (USER_POSTS, POST_USERS)
            )
            writers = [
                lambda: write(
                    USER_POSTS,
                    views.newest_per_user_and_time(by_user, _PARTITION_COLUMNS),
                    clustered=True,
                ),
                lambda: write(
                    POST_USERS,
                    views.newest_per_post_and_user(by_post, _PARTITION_COLUMNS),
                    clustered=True,
                ),
                lambda: write(
                    GRAPH, batch_layer.build_monthly_adjacency(df), clustered=True
                ),
            ]
            run_concurrently(self.spark, writers)
        return self

    def sizes(self) -> DataFrame:
        """Return each table's row count and the graph's total edge weight, per month."""

        def select_row_indicator(table: Table, name: str) -> DataFrame:
            return self.store.read(table).select("year_month", F.lit(1).alias(name))

        metrics = [
            select_row_indicator(ACTIVITY, "comments"),
            select_row_indicator(USER_POSTS, "user_post_rows"),
            select_row_indicator(POST_USERS, "post_user_rows"),
            adjacency_to_edges(self.store.read(GRAPH)).selectExpr(
                "year_month", "1 AS edges", "weight AS total_weight"
            ),
        ]
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metrics)
        return (
            df.groupBy("year_month")
            .agg(*[F.sum(name).alias(name) for name in df.columns[1:]])
            .fillna(0)
        )
