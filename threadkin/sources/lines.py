"""Read raw text lines from a directory tree or a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.sources import schemas

# Spark and Hadoop write output as a directory of part files, so the directory is treated as the source file.
_PART_FILE_PATTERN = r"/part-[^/]*\z"


def is_table(path: str) -> bool:
    """Return whether the path ends in ``.parquet``. Other paths are treated as text files or directories of them."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``source_file`` and ``raw_line``. Filtering on ``source_file`` prunes whole files."""
    if is_table(path):
        return spark.read.schema(schemas.RAW_LINE_SCHEMA).parquet(path).drop("line_id")
    text_df = spark.read.text(path, recursiveFileLookup=True)
    source_file = F.regexp_replace("_metadata.file_path", _PART_FILE_PATTERN, "")
    return text_df.select(
        source_file.alias("source_file"), F.col("value").alias("raw_line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as in ``read_lines``, with a unique ``line_id``."""
    if is_table(path):
        return spark.read.schema(schemas.RAW_LINE_SCHEMA).parquet(path)
    return read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), "*"
    )
