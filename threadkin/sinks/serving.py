"""Serving store sinks. Writes are upserts by key, so loads are idempotent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadkin.concurrency import run_concurrently
from threadkin.operators.ranking import latest_per_key
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store, Table

# Holds a composite key as a JSON array, for stores that support only a single key column.
_COMPOSITE_KEY_COLUMN = "joint_key"


@dataclass(frozen=True)
class ServingTable:
    """A table in a serving store. The first ``key`` column is its partition key."""

    name: str
    columns: str
    key: Sequence[str]

    @property
    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names


class Destination(Protocol):
    def upsert(self, tables: Mapping[ServingTable, DataFrame]) -> None:
        """Insert or replace the given rows by key."""

    def synchronize(self, tables: Mapping[ServingTable, DataFrame]) -> None:
        """Upsert the given rows and remove all other keys from these tables."""

    def read(self, table: ServingTable) -> DataFrame:
        """Read the table's current rows. Filters on the partition key are pushed down to the store."""


@dataclass(frozen=True)
class ConnectorSink:
    """A sink backed by a Spark connector that treats appends as upserts. Its JAR must be on the classpath.

    ``key_option`` is the name of the connector option that specifies its single key column, if required.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    key_option: str | None = None

    def upsert(self, tables: Mapping[ServingTable, DataFrame]) -> None:
        for table, df in tables.items():
            self._write(table, df)

    def synchronize(self, tables: Mapping[ServingTable, DataFrame]) -> None:
        """Upsert rows and expire stale keys with null values and a one-second TTL, as connectors cannot delete."""
        for table, df in tables.items():
            self._write(table, df)
            stale_keys_df = materialize(
                self.read(table)
                .select(*table.key)
                .join(df, list(table.key), "left_anti")
            )
            self._write(
                table,
                df.limit(0).unionByName(stale_keys_df, allowMissingColumns=True),
                ttl="1",
            )

    def read(self, table: ServingTable) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self._options(table))
            .load()
            .select(*table.names)
        )

    def _write(self, table: ServingTable, df: DataFrame, **options: str) -> None:
        options |= self._options(table)
        if _COMPOSITE_KEY_COLUMN in options.values():
            df = df.withColumn(_COMPOSITE_KEY_COLUMN, F.to_json(F.array(*table.key)))
        # Sort by key so the connector can batch its writes by partition.
        df.sortWithinPartitions(*table.key).write.format(self.format).options(
            **options
        ).mode("append").save()

    def _options(self, table: ServingTable) -> dict[str, str]:
        key_options = (
            {
                self.key_option: (
                    table.key[0] if len(table.key) == 1 else _COMPOSITE_KEY_COLUMN
                )
            }
            if self.key_option
            else {}
        )
        return {**self.options, **key_options, "table": table.name}


def create_cassandra_sink(spark: SparkSession, keyspace: str) -> ConnectorSink:
    """Create a sink for a keyspace using the Spark Cassandra Connector."""
    return ConnectorSink(
        spark, "org.apache.spark.sql.cassandra", {"keyspace": keyspace}
    )


def create_redis_sink(spark: SparkSession) -> ConnectorSink:
    """Create a cache sink using Spark-Redis."""
    return ConnectorSink(spark, "org.apache.spark.sql.redis", key_option="key.column")


class Folder:
    """A serving sink backed by Parquet tables sorted by key, for bulk loaders and load validation."""

    def __init__(self, store: Store):
        self.store = store

    def upsert(self, tables: Mapping[ServingTable, DataFrame]) -> None:
        self._load(tables, keep_others=True)

    def synchronize(self, tables: Mapping[ServingTable, DataFrame]) -> None:
        self._load(tables, keep_others=False)

    def read(self, table: ServingTable) -> DataFrame:
        return self.store.read(_stored(table)).drop("version")

    def _load(
        self, tables: Mapping[ServingTable, DataFrame], keep_others: bool
    ) -> None:
        def write_table(table: Table, df: DataFrame) -> None:
            self.store.append(
                table, df.withColumn("version", F.lit(self.store.version + 1))
            )
            self.store.compact_in_tiers(table)

        self.store.reload()
        with self.store.transaction():
            for table in () if keep_others else tables:
                self.store.clear(_stored(table))
            run_concurrently(
                self.store.spark,
                [
                    partial(write_table, _stored(table), df)
                    for table, df in tables.items()
                ],
            )


def _stored(table: ServingTable) -> Table:
    keep_latest = partial(latest_per_key, key=table.key, version=["version"])
    return Table(
        table.name, f"{table.columns}, version bigint", tuple(table.key), keep_latest
    )
