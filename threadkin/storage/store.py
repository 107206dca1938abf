"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot update several tables atomically, so every write goes to a new subdirectory, and a
small versioned JSON commit file, written last, lists the active subdirectories. A job that fails midway
leaves no visible changes and is safe to rerun. Files are never overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadkin import settings
from threadkin.functions.columns import sort_keys
from threadkin.operators.joins import KeyFilter
from threadkin.storage.files import HadoopFileSystem

Transform = Callable[[DataFrame], DataFrame]

# Small pages and long column index min/max values let lookups in a sorted table skip most unrelated rows.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.columnindex.truncate.length": 256,
}

# For stores with large tables. Small pages repeat few names, so they only compress well with entropy coding.
HIGH_COMPRESSION_CODEC = "zstd"

# Marks a write that may contain duplicate keys.
_UNCOMPACTED_SUFFIX = "-unfolded"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``order`` is the sort order on disk, which enables page skipping for lookups by its first column.
    ``also_by`` maintains a secondary copy for lookups by another column.
    ``fold`` is a merge-on-read function that reduces appended rows to one row per key, so an upsert or
    an increment writes only the new rows. ``by_month`` partitions the files by ``year_month``.
    """

    name: str
    columns: str
    order: tuple[str, ...] = ()
    fold: Transform | None = None
    by_month: bool = False
    also_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Store:
    """The tables under ``root`` as of their latest commit. Only one writer at a time is supported."""

    def __init__(self, spark: SparkSession, root: str, codec: str | None = None):
        self.spark = spark
        self._compression = {"compression": codec} if codec else {}
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, root)
        self.reload()

    def reload(self) -> None:
        """Load the latest commit, discarding uncommitted writes."""
        latest_version = self._latest_version()
        commit = (
            json.loads(self.files.read_text(self._commit_file(latest_version)))
            if latest_version
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.notes: dict = commit.get("notes", {})
        # Table name -> active write ID -> month from which that write is superseded, or None.
        self._writes: dict[str, dict[str, str | None]] = commit.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._writes

    def read(self, table: Table, key_filter: Transform | None = None) -> DataFrame:
        """Read the table, applying ``key_filter`` before merging. The result is empty if it was never written."""
        return self.folded(table, self.scan(table, key_filter))

    def scan(self, table: Table, key_filter: Transform | None = None) -> DataFrame:
        """Read the table's unmerged rows, using the secondary copy for key lookups on ``also_by``."""
        use_secondary = isinstance(key_filter, KeyFilter) and key_filter.columns == (
            table.also_by,
        )
        df = self._scan(table, self._writes.get(table.name, {}), use_secondary)
        return key_filter(df) if key_filter else df

    def folded(self, table: Table, scanned_df: DataFrame) -> DataFrame:
        """Merge scanned rows into one row per key, if the table defines a ``fold``."""
        df = (
            table.fold(scanned_df)
            if table.fold and self._is_split(table)
            else scanned_df
        )
        return df.select(*table.schema.names)

    @contextmanager
    def transaction(self, **notes) -> Iterator[None]:
        """Atomically commit all writes made inside the block, with ``notes`` as commit metadata."""
        try:
            yield
            self.version += 1
            self.notes |= notes
            commit = {
                "version": self.version,
                "notes": self.notes,
                "tables": self._writes,
            }
            self.files.publish_text(self._commit_file(self.version), json.dumps(commit))
        except BaseException:
            self.reload()
            raise

    def append(self, table: Table, df: DataFrame, folded: bool = True) -> None:
        """Append rows without a shuffle. For a table with a ``fold``, this is an upsert.

        If ``folded`` is true, ``df`` must contain at most one row per key.
        """
        write_id = self._write(
            table, df, clustered=True, suffix="" if folded else _UNCOMPACTED_SUFFIX
        )
        self._writes[table.name] = self._writes.get(table.name, {}) | {write_id: None}

    def replace(
        self,
        table: Table,
        df: DataFrame,
        from_month: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the whole table, or only its partitions from ``from_month`` onward.

        Rows that are already ``clustered`` by the first sort column are sorted without a shuffle.
        """
        previous_writes = self._writes.get(table.name, {}) if from_month else {}
        retained_writes = {
            write_id: min(cutoff or from_month, from_month)
            for write_id, cutoff in previous_writes.items()
        }
        self._writes[table.name] = retained_writes | {
            self._write(table, df, clustered): None
        }

    def save(self, table: Table, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Replace one table in its own transaction, and read it back."""
        with self.transaction():
            self.replace(table, df, clustered=clustered)
        return self.read(table)

    def compact(self, table: Table) -> None:
        """Compact all of a table's writes into one, applying its ``fold`` if it has one."""
        if self._is_split(table):
            self.replace(table, self.read(table))

    def compact_recent(self, table: Table, num_writes: int) -> None:
        """Compact only the last ``num_writes`` appends into one write, at a cost independent of table size."""
        writes = list(self._writes.get(table.name, {}).items())
        if len(writes) <= num_writes:
            self.compact(table)
        else:
            # Don't merge by key: retractions and tombstones for older rows must be preserved.
            compacted_id = self._write(
                table, self._scan(table, dict(writes[-num_writes:])), clustered=False
            )
            self._writes[table.name] = dict(writes[:-num_writes]) | {compacted_id: None}

    def compact_in_tiers(self, table: Table) -> None:
        """Run tiered compaction, keeping write count and lookup cost logarithmic when every commit appends."""
        interval = max(settings.COMPACT_EVERY.of(self.spark), 2)
        commit_count = self.version + 1
        while commit_count % interval == 0:
            self.compact_recent(table, interval)
            commit_count //= interval

    def new_folder(self, label: str) -> str:
        """Return a unique path for a non-table artifact, such as a model. Publish it via the commit's ``notes``."""
        return f"{self.root}/{label}/{uuid.uuid4().hex}"

    def unused_folders(self) -> list[str]:
        """List write directories that this commit does not reference. They are safe to delete once no job is running."""
        active_dirs = {
            f"write={write_id}"
            for writes in self._writes.values()
            for write_id in writes
        }
        return [
            path
            for path in self.files.matches(f"{self.root}/*/write=*")
            if path.rpartition("/")[2] not in active_dirs
        ]

    def clear(self, table: Table | None = None) -> None:
        """Logically drop the given table, or all tables if none is given."""
        self._writes = {
            name: writes
            for name, writes in self._writes.items()
            if table and name != table.name
        }

    def _write(
        self, table: Table, df: DataFrame, clustered: bool, suffix: str = ""
    ) -> str:
        write_id = f"w{uuid.uuid4().hex}{suffix}"
        partition_cols = ["year_month"] if table.by_month else []
        df = df.select(*table.schema.names).to(table.schema)
        if table.order:
            sort = df.sortWithinPartitions if clustered else df.orderBy
            df = sort(*partition_cols, *sort_keys(table.order))
        options = self._compression | (_LOOKUP_PARQUET_OPTIONS if table.order else {})
        df.write.options(**options).partitionBy(*partition_cols).parquet(
            f"{self._folder(table)}/write={write_id}"
        )
        if table.also_by:
            written_df = self._scan(table, {write_id: None})
            secondary_df = (
                written_df.sortWithinPartitions if clustered else written_df.orderBy
            )(table.also_by)
            secondary_df.write.options(**options | _LOOKUP_PARQUET_OPTIONS).parquet(
                f"{self._folder(table, copy=True)}/write={write_id}"
            )
        return write_id

    def _scan(
        self, table: Table, writes: dict[str, str | None], use_secondary: bool = False
    ) -> DataFrame:
        if not writes:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        table_dir = self._folder(table, use_secondary)
        # Disable dictionary filtering, which would decode a dictionary for every lookup key.
        options = {"basePath": table_dir, "parquet.filter.dictionary.enabled": False}
        reader = self.spark.read.schema(table.schema).options(**options)
        df = reader.parquet(*[f"{table_dir}/write={write_id}" for write_id in writes])
        for write_id, cutoff in writes.items():
            if cutoff and "write" in df.columns:
                df = df.filter(
                    (F.col("write") != write_id) | (F.col("year_month") < cutoff)
                )
        return df.drop("write")

    def _folder(self, table: Table, copy: bool = False) -> str:
        return f"{self.root}/{table.name}" + (f"_by_{table.also_by}" if copy else "")

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _is_split(self, table: Table) -> bool:
        writes = self._writes.get(table.name, {})
        return len(writes) > 1 or any(
            write_id.endswith(_UNCOMPACTED_SUFFIX) for write_id in writes
        )
