"""Input normalization and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin import settings

# Estimated size of a row with a numeric key in a broadcast hash table.
_ROW_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_cols``, to avoid name collisions with output columns."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, for operators whose output references rows by id.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the greatest
    ``content_col`` is kept. If ids are already unique, only the ids are scanned and full rows are not shuffled.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    sort_key = F.struct(F.col(content_col), F.to_json(F.struct("*")))
    keyed_df = valid_df.select(
        F.col(key).alias("id"), F.struct("*").alias("row"), sort_key.alias("preference")
    )
    return (
        keyed_df.groupBy("id")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint if the materialized ``df`` fits the broadcast limit. Larger inputs use a shuffle join."""
    row_bytes = (
        F.lit(_ROW_BYTES) if payload_bytes is None else payload_bytes + _ROW_BYTES
    )
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return (
        F.broadcast(df)
        if total_bytes <= settings.BROADCAST_BYTES.of(df.sparkSession)
        else df
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE does not coalesce it."""
    return df.repartition(settings.get_shuffle_partitions(df.sparkSession), *keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
