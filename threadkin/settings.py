"""Performance tuning settings. Each can be overridden with ``--conf``; none affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Rows per side in each tile of a many-to-many join.
TILE_ROWS = Setting("spark.threadkin.tileRows", 512)

# Target rows per task when a small shuffle expands into many pairs.
TASK_ROWS = Setting("spark.threadkin.taskRows", 2_000_000)

# Posts with more commenters than this are hot keys; neighbor searches never generate their commenter pairs.
CROWD_SIZE = Setting("spark.threadkin.crowdSize", 1000)

# Maximum measured size of a DataFrame to broadcast.
BROADCAST_BYTES = Setting("spark.threadkin.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of lookup keys to push down as a filter for Parquet page skipping.
LISTED_KEYS = Setting("spark.threadkin.listedKeys", 32_768)

# Tiered compaction factor: merge the files of this many micro-batches, then this many merged writes, and so on.
COMPACT_EVERY = Setting("spark.threadkin.compactEvery", 8)
