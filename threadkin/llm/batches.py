"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 * 1024 * 1024


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL column list to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes in ``column``. Oversized values are not split."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch[column]).to_numpy()) // target_bytes
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the offsets that delimit them."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Zero-copy inverse of ``utf8_bytes``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
