"""Spark session setup for the CLI."""

from pyspark import SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join, which avoids sorting, when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Every micro-batch reuses the same few hundred generated classes and creates checkpoints that need cleanup.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let streaming queries share generated classes with their parent session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(app_name: str = "threadkin") -> SparkSession:
    """Get or create a session. Settings from ``spark-submit`` or the cluster override DEFAULTS."""
    unset_defaults = {
        key: value
        for key, value in DEFAULTS.items()
        if SparkContext.getSystemProperty(key) is None
    }
    return (
        SparkSession.builder.appName(app_name).config(map=unset_defaults).getOrCreate()
    )
