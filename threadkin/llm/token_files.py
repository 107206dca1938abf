"""Read and write token ids as entropy-coded binary files whose blocks decode independently and in parallel.

A folder contains ``tokens-NNNNNNN.rans`` files, range-partitioned and sorted by ``doc_id``, and a
Parquet ``manifest`` of their names that is committed last. All numbers are little-endian.

    file      table, block ..., index, trailer
    table     zlib-compressed u32 frequency per token id, identical in all files
    block     checkpoint (i64 state per lane), i64 doc_id and u32 length per document, u32 code words
    index     one ``_INDEX_ENTRY`` per block, with CRC-32s of its bytes and of its ids as u32
    trailer   u32 table size in bytes, u32 block count, u32 CRC-32 of the index, magic
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadkin.llm.batches import lengths_to_offsets, slice_batches
from threadkin.llm.frames import (
    deduplicate_by_id,
    repartition_for_compute,
    select_texts,
)
from threadkin.llm.rans import RansCoder, scaled_frequencies
from threadkin.llm.sharding import prefix_sums
from threadkin.llm.shared_files import (
    CorruptFileError,
    resolve_folder_uri,
    new_file,
    open_file,
)
from threadkin.llm.tokenizing import broadcast_encoder
from threadkin.storage.scratch import materialize, make_scratch_path

BLOCK_TOKENS = 1 << 20

_MAGIC = b"RANSIDS1"
_TRAILER_FORMAT = "<III8s"
_INDEX_FIELDS = (
    "offset",
    "n_bytes",
    "n_lanes",
    "n_docs",
    "n_tokens",
    "bytes_crc",
    "ids_crc",
)
_INDEX_ENTRY = np.dtype([(name, "<i8") for name in _INDEX_FIELDS])

# Number of adjacent blocks assigned to one reader, so it opens the file and loads the frequency table only once.
_BLOCKS_PER_READ = 4


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new ``folder``, sorted by ``doc_id``.

    Texts are tokenized once, and the frequency table covers the entire corpus. A block is flushed once
    it reaches ``block_tokens``. Documents never span blocks, so a very long text produces an oversized block.

    A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped and the rest are
    deduplicated (see ``deduplicate_by_id``). Other columns are ignored. Empty input produces an empty manifest.
    """
    folder = resolve_folder_uri(docs_df.sparkSession, folder)
    vocab_size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenized_df = _tokenized(
        select_texts(deduplicate_by_id(docs_df)), tokenizer_path, end_id, id_dtype
    )
    frequencies = scaled_frequencies(
        _count_token_ids(tokenized_df, vocab_size, id_dtype)
    ).astype("<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(batches, id_dtype, block_tokens)
        if first_block := next(blocks, None):
            file_name = f"tokens-{TaskContext.get().partitionId():07d}.rans"
            _write_file(
                f"{folder}/{file_name}", frequencies, chain([first_block], blocks)
            )
            yield pa.record_batch({"file": [file_name]})

    tokenized_df.orderBy("doc_id").mapInArrow(
        write_partition, "file string"
    ).write.parquet(f"{folder}/manifest")


def read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's index and return one row per block, with its global token offset in ``start``."""
    folder = resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with open_file(f"{folder}/{file_name}") as file:
                _, index = _read_index(file)
            columns = {field: index[field].copy() for field in _INDEX_FIELDS}
            yield pa.record_batch(
                {"file": [file_name] * len(index), "block": np.arange(len(index))}
                | columns
            )

    schema = "file string, block long, " + ", ".join(
        f"{field} long" for field in _INDEX_FIELDS
    )
    manifest_df = repartition_for_compute(
        spark.read.schema("file string").parquet(f"{folder}/manifest"), "file"
    )
    return prefix_sums(
        materialize(manifest_df.mapInArrow(read_partition, schema)),
        ["file", "block"],
        "n_tokens",
    )[0]


def read_token_files(
    spark: SparkSession, folder: str, blocks_df: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start``, ``n_tokens`` and ``ids`` (little-endian u32 bytes).

    Decodes all blocks, or only those in ``blocks_df`` (rows of ``read_block_index``). A corrupt block fails the job.
    """
    folder = resolve_folder_uri(spark, folder)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with open_file(f"{folder}/{file_name}") as file:
                table_bytes, _ = _read_index(file)
                coder = RansCoder(
                    np.frombuffer(zlib.decompress(file.read_at(table_bytes, 0)), "<u4")
                )
                for entry in entries:
                    yield _decode_block(
                        file.read_at(entry["n_bytes"], entry["offset"]), entry, coder
                    )

    blocks_df = read_block_index(spark, folder) if blocks_df is None else blocks_df
    reads_df = repartition_for_compute(
        blocks_df.withColumn("read", F.expr(f"block DIV {_BLOCKS_PER_READ}")),
        "file",
        "read",
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return reads_df.sortWithinPartitions("file", "block").mapInArrow(
        decode_partition, schema
    )


def _tokenized(
    corpus_df: DataFrame, tokenizer_path: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize documents into ``ids`` of the smallest dtype, materialized for the counting and encoding passes."""
    get_encoder = broadcast_encoder(corpus_df.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, bounds, _ = get_encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_dtype), bounds[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": _to_binary_array(
                        ids_with_eos, bounds + np.arange(len(bounds))
                    ),
                }
            )

    schema = "doc_id long, ids binary"
    path = make_scratch_path(corpus_df.sparkSession, "ids")
    options = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}
    corpus_df.mapInArrow(tokenize_partition, schema).write.options(**options).parquet(
        path
    )
    return corpus_df.sparkSession.read.schema(schema).parquet(path)


def _count_token_ids(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return token counts as an array of length ``vocab_size``. Each task emits one partial histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals_df = (
        tokenized_df.select("ids")
        .mapInArrow(count_partition, "id long, uses long")
        .groupBy("id")
        .sum("uses")
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, total in totals_df.collect():
        counts[token_id] = total
    return counts


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], id_dtype: np.dtype, block_tokens: int
) -> Iterator[dict[int, np.ndarray]]:
    """Group consecutive documents into ``{doc_id: ids}`` blocks of roughly ``block_tokens`` tokens."""
    block, n_tokens = {}, 0
    for batch in slice_batches(batches, "ids"):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True
        ):
            block[doc_id] = np.frombuffer(ids, id_dtype)
            n_tokens += len(block[doc_id])
            if n_tokens >= block_tokens:
                yield block
                block, n_tokens = {}, 0
    if block:
        yield block


def _write_file(
    uri: str, frequencies: np.ndarray, blocks: Iterable[dict[int, np.ndarray]]
) -> None:
    coder = RansCoder(frequencies)
    table = zlib.compress(frequencies.tobytes())
    entries = []
    with new_file(uri) as file:
        file.write(table)
        for block in blocks:
            ids = np.concatenate(list(block.values()), dtype="<u4")
            states, code_words = coder.encode(ids)
            doc_ids, lengths = np.array(list(block), "<i8"), np.array(
                [len(tokens) for tokens in block.values()], "<u4"
            )
            data = b"".join(
                [states.astype("<i8"), doc_ids, lengths, code_words.astype("<u4")]
            )
            sizes = (len(data), len(states), len(block), len(ids))
            entries.append((file.tell(), *sizes, zlib.crc32(data), zlib.crc32(ids)))
            file.write(data)
        index = np.array(entries, _INDEX_ENTRY).tobytes()
        file.write(
            index
            + struct.pack(
                _TRAILER_FORMAT, len(table), len(entries), zlib.crc32(index), _MAGIC
            )
        )


def _read_index(file: pa.NativeFile) -> tuple[int, np.ndarray]:
    """Return the frequency table's size in bytes and the file's block index."""
    trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
    trailer_offset = file.size() - trailer_bytes
    trailer = file.read_at(trailer_bytes, max(trailer_offset, 0))
    if trailer_offset < 0 or not trailer.endswith(_MAGIC):
        raise CorruptFileError("not a complete token file")
    table_bytes, n_blocks, checksum, _ = struct.unpack(_TRAILER_FORMAT, trailer)
    index_bytes = min(n_blocks * _INDEX_ENTRY.itemsize, trailer_offset)
    index = file.read_at(index_bytes, trailer_offset - index_bytes)
    if zlib.crc32(index) != checksum:
        raise CorruptFileError("the index of a token file does not match its checksum")
    return table_bytes, np.frombuffer(index, _INDEX_ENTRY)


def _decode_block(data: bytes, entry: dict, coder: RansCoder) -> pa.RecordBatch:
    if zlib.crc32(data) != entry["bytes_crc"]:
        raise CorruptFileError(
            f"block {entry['block']} of {entry['file']} does not match its checksum"
        )
    i64_values = np.frombuffer(data, "<i8", entry["n_lanes"] + entry["n_docs"])
    states, doc_ids = np.split(i64_values, [entry["n_lanes"]])
    lengths, code_words = np.split(
        np.frombuffer(data, "<u4", offset=i64_values.nbytes), [entry["n_docs"]]
    )
    ids = coder.decode(states, code_words, entry["n_tokens"]).astype("<u4", copy=False)
    if zlib.crc32(ids) != entry["ids_crc"]:
        raise CorruptFileError(
            f"the ids in block {entry['block']} of {entry['file']} do not match their checksum"
        )
    bounds = lengths_to_offsets(lengths)
    span_columns = {"start": entry["start"] + bounds[:-1], "n_tokens": np.diff(bounds)}
    return pa.record_batch(
        {"doc_id": doc_ids} | span_columns | {"ids": _to_binary_array(ids, bounds)}
    )


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert ``ids`` to an Arrow binary array with one value per pair of consecutive bounds."""
    offsets = (bounds * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
