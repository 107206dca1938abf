"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.llm.batches import lengths_to_offsets, slice_batches
from threadkin.llm.frames import (
    deduplicate_by_id,
    repartition_for_compute,
    select_texts,
)
from threadkin.llm.tokenizing import broadcast_encoder
from threadkin.storage.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# Number of pieces that one task packs together. Padding is well below one percent at this size.
POOL_PIECES = 16_384

_PLACEMENTS_SCHEMA = (
    "doc_id long, piece long, token_start long, n_tokens long, "
    "sequence_id long, sequence_length long, sequence_tokens long, offset long"
)


def training_costs(lengths: Sequence[int] = SEQUENCE_LENGTHS) -> dict[int, float]:
    """Estimate the cost in tokens of each sequence length: fixed overhead, token count and quadratic attention."""
    return {length: 64 + length + length**2 / 65_536 for length in lengths}


def pack_documents(
    docs: DataFrame, tokenizer: str, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Tokenize the full texts, add one EOS token to each, and ``pack`` them.

    A null or empty text has only its EOS token. Null ids are dropped and duplicate ids count once
    (see ``deduplicate_by_id``). Other columns are ignored, and an empty input produces no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": get_encoder().count(batch["text"]) + 1,
                }
            )

    return pack(
        select_texts(deduplicate_by_id(docs)).mapInArrow(
            count_tokens, "doc_id long, n_tokens long"
        ),
        costs,
    )


def pack(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack the ``n_tokens`` of each ``doc_id`` into sequences, given the cost of each allowed sequence length.

    Only documents over the maximum length are split, into full-length pieces and a remainder. The result has
    one row per piece, with its ``token_start`` in the document, its ``n_tokens``, and its ``offset`` in sequence
    ``sequence_id``. The first ``sequence_tokens`` of that sequence's ``sequence_length`` positions are filled.

    Pieces are hashed into pools of about ``pool_pieces`` to avoid skew by source or size. Ties are broken
    by id, so the result does not depend on partitioning. Rows without tokens produce no pieces.
    """
    costs = dict(sorted((costs or training_costs()).items()))
    if min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    max_length = max(costs)
    starts = F.posexplode(
        F.sequence(F.lit(0), F.col("n_tokens").cast("long") - 1, F.lit(max_length))
    )
    pieces = materialize(
        token_counts.filter("n_tokens > 0")
        .select(
            F.col("doc_id").cast("long"),
            "n_tokens",
            starts.alias("piece", "token_start"),
        )
        .selectExpr(
            "doc_id",
            "bigint(piece)",
            "token_start",
            f"least(n_tokens - token_start, {max_length}) AS n_tokens",
        )
    )
    n_pools = max(1, -(-pieces.count() // pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        bin_ids, offsets, bin_loads = best_fit_decreasing(
            pool["n_tokens"].to_numpy(), costs
        )
        placements = {
            "sequence_id": bin_ids * n_pools + pool["pool"].to_numpy(),
            "sequence_length": downsize_bins(bin_loads, costs)[bin_ids],
            "sequence_tokens": bin_loads[bin_ids],
            "offset": offsets,
        }
        return pa.table(
            {
                name: pool[name]
                for name in ("doc_id", "piece", "token_start", "n_tokens")
            }
            | placements
        )

    pooled_pieces = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools))
    )
    return (
        repartition_for_compute(pooled_pieces, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)
    )


def best_fit_decreasing(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's bin and offset, and each bin's final load. ``sizes`` must be in descending order.

    Each item goes into the open bin, of any length, where it leaves the least free space. If it fits in none, a new
    bin is opened with the length that has the lowest cost per token that this and the remaining items could fill.
    """
    ascending_sizes = sizes[::-1].tolist()
    cumulative_sizes = lengths_to_offsets(sizes[::-1]).tolist()

    def choose_bin_length(size: int, n_remaining: int) -> int:
        def cost_per_token(length: int) -> float:
            eligible_tokens = cumulative_sizes[
                bisect_left(ascending_sizes, length - size + 1, 0, n_remaining)
            ]
            return costs[length] / min(length, size + eligible_tokens)

        return min((length for length in costs if length >= size), key=cost_per_token)

    open_bins = []
    bin_loads = []
    bin_ids = []
    offsets = []
    for item_idx, size in enumerate(sizes.tolist()):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = choose_bin_length(size, len(sizes) - item_idx - 1)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        np.array(bin_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(bin_loads, np.int64),
    )


def downsize_bins(bin_loads: np.ndarray, costs: Mapping[int, float]) -> np.ndarray:
    """Return the lowest-cost allowed length that fits each bin's contents."""
    lengths = np.array(list(costs), np.int64)
    length_costs = np.array(list(costs.values()), float)
    return lengths[
        np.where(lengths >= bin_loads[:, None], length_costs, np.inf).argmin(axis=1)
    ]
