"""Split documents into contiguous, size-balanced shards using global prefix sums of their byte sizes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from threadkin.llm.batches import lengths_to_offsets
from threadkin.llm.frames import text_or_empty
from threadkin.storage.scratch import checkpoint

# Capped because one row per shard is broadcast to every executor.
MAX_SHARDS = 1_000_000


def prefix_sums(
    df: DataFrame, order_cols: Sequence[str], size_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based ``row_no`` and the exclusive prefix sum of ``size_col`` as ``start``; also return the total.

    Rows are range-partitioned and sorted. Only per-partition totals are collected to the driver, and
    each partition then continues from the sum of the preceding ones, without another shuffle.
    """
    # Use the input partition id as a tiebreaker so that a hot key can span several range partitions.
    partitioned = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_source")
        .drop("_source")
    )
    # Checkpoint so that both passes see the same sampled range bounds and tie order.
    sorted_df = checkpoint(partitioned.sortWithinPartitions(*order_cols))
    partition_totals = sorted_df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count("*"), F.sum(size_col)
    )
    partition_offsets = {}
    total_rows = 0
    total_size = 0
    for partition_id, row_count, partition_size in sorted(partition_totals.collect()):
        partition_offsets[partition_id] = (total_rows, total_size)
        total_rows = total_rows + row_count
        total_size = total_size + partition_size

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_no, start = partition_offsets.get(TaskContext.get().partitionId(), (0, 0))
        for batch in batches:
            offsets = start + lengths_to_offsets(batch[size_col].to_numpy())
            numbered = batch.append_column(
                "row_no", pa.array(row_no + np.arange(batch.num_rows))
            )
            yield numbered.append_column("start", pa.array(offsets[:-1]))
            row_no = row_no + batch.num_rows
            start = offsets[-1]

    schema = StructType(
        [
            *sorted_df.schema,
            StructField("row_no", LongType()),
            StructField("start", LongType()),
        ]
    )
    # Checkpoint because a downstream union or coalesce would change the partition ids seen by ``add_offsets``.
    return checkpoint(sorted_df.mapInArrow(add_offsets, schema)), total_size


def assign_shards(
    docs: DataFrame, num_shards: int, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, ``size``, the ``carry`` columns, global ``start``, ``shard`` and ``slot`` for each input row.

    A document's size is its UTF-8 byte length plus one for a separator, so null or empty text has size 1.
    The bytes, in ``doc_id`` order, are split into ``num_shards`` equal ranges, and each document is assigned
    by its midpoint. A shard therefore deviates from its target size by at most the largest document, and
    a shard spanned by a very long document can be empty. Slots are zero-based within each shard.

    Null ids sort first and duplicate rows get adjacent slots. Other columns are ignored, and empty
    input returns no rows. Text is not shuffled unless it is included in ``carry``.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    # Checkpoint so that sampling the range bounds does not rescan the text.
    doc_sizes = checkpoint(docs.select("doc_id", size.alias("size"), *carry))
    doc_offsets, total_size = prefix_sums(doc_sizes, ["doc_id", "size"], "size")
    shard = F.expr(
        f"int(CAST(2 * start + size AS DECIMAL(25)) * {num_shards} DIV {2 * max(total_size, 1)})"
    )
    assignments = doc_offsets.withColumn("shard", shard)
    shard_starts = assignments.groupBy("shard").agg(F.min("row_no").alias("first_row"))
    slot = (F.col("row_no") - F.col("first_row")).alias("slot")
    return assignments.join(F.broadcast(shard_starts), "shard").select(
        *doc_sizes.columns, "start", "shard", slot
    )


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write Parquet partitioned by ``shard``, with ``slot`` and the full input row as a ``document`` struct.

    A large shard is written by multiple tasks; reading its files in name order yields ascending slots.
    """
    assignments = assign_shards(
        docs, num_shards, carry=[F.struct("*").alias("document")]
    )
    sorted_df = assignments.select("shard", "slot", "document").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))
