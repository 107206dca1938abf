"""Read and write WARC 1.1 archives as seekable Zstandard bundles.

Records are grouped into independent frames, and each ``.warc.zst`` file ends with a seek table in
Zstandard's seekable format, so any ``zstd`` tool decompresses it to a plain WARC file. A Parquet ``index``,
committed last, maps each record to its file, its frame and its offset within the frame. Scans split
files by frame, and a single-record lookup reads only one frame.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.llm.batches import arrow_schema, slice_batches
from threadkin.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    repartition_for_compute,
    text_or_empty,
)
from threadkin.llm.shared_files import (
    CorruptFileError,
    resolve_folder_uri,
    new_file,
    open_file,
)
from threadkin.operators.joins import lookup_join
from threadkin.storage.scratch import materialize

FRAME_BYTES = 1024 * 1024

# Below this size, repeating a payload is cheaper than writing a revisit record.
MIN_REVISIT_BYTES = 100

# Zstandard's seekable format: a skippable frame of (compressed size, size, checksum) entries and a footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SEEK_ENTRY = "<III"
_SEEK_FOOTER = "<IBI"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"

# Number of adjacent frames assigned to one reader, so it opens the file and loads the seek table only once.
_FRAMES_PER_READ = 8

_INDEX_SCHEMA = (
    "record_id string, page_id long, file string, frame long, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def record_id(page_id: int, digest: str) -> str:
    """Build a deterministic record id from the page id and digest, so task retries write identical records."""
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}')}>"
    )


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    frame_bytes: int = FRAME_BYTES,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new ``folder``, one file per task.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the lowest page id gets a response record and
    the rest get revisit records. Records never span frames, so a very large page produces an oversized frame.

    Null HTML becomes an empty payload. URLs are percent-encoded, and a null or empty URL becomes
    ``urn:page:<id>``. Rows with a null id are dropped and the rest are deduplicated (see
    ``deduplicate_by_id``). Other columns are ignored. Empty input produces an empty index.
    """
    folder, schema = resolve_folder_uri(pages_df.sparkSession, folder), arrow_schema(
        _INDEX_SCHEMA
    )
    pages_df = deduplicate_by_id(pages_df, "page_id", "html").select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").alias("payload"),
    )
    pages_df = pages_df.withColumn("payload", F.col("payload").cast("binary"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        frames = _iter_frames(
            (_build_record(page, captured_at) for page in rows), frame_bytes
        )
        if first_frame := next(frames, None):
            file_name = f"pages-{TaskContext.get().partitionId():07d}.warc.zst"
            for entries in _write_bundle(
                folder, file_name, chain([first_frame], frames)
            ):
                yield pa.RecordBatch.from_pylist(entries, schema)

    revisits_df = broadcast_if_small(
        materialize(_find_revisits(pages_df)), F.octet_length("original.url")
    )
    # Sort so that a retried task writes the same file layout as the attempt whose index was committed.
    records_df = pages_df.join(revisits_df, "page_id", "left").sortWithinPartitions(
        "page_id"
    )
    records_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``file``, ``frame``, and in-frame ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all records from the archive, or only those whose ``record_id`` or ``page_id`` is in ``wanted``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null ``payload``
    and the response's page id in ``refers_to``. A frame or payload checksum mismatch fails the job.
    """
    folder, schema, index_df = (
        resolve_folder_uri(spark, folder),
        arrow_schema(_RECORD_SCHEMA),
        read_index(spark, folder),
    )
    if wanted is not None:
        index_df = index_df.join(
            wanted,
            "record_id" if "record_id" in wanted.columns else "page_id",
            "left_semi",
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, frames in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with open_file(f"{folder}/{file_name}") as file:
                seek_table = _read_seek_table(file)
                for frame in frames:
                    data = _read_frame(file, *seek_table[frame["frame"]])
                    yield pa.RecordBatch.from_pylist(
                        [_parse_record(data, offset) for offset in frame["offsets"]],
                        schema,
                    )

    reads_df = repartition_for_compute(
        index_df.withColumn("read", F.expr(f"frame DIV {_FRAMES_PER_READ}")),
        "file",
        "read",
    )
    frames_df = reads_df.groupBy("file", "read", "frame").agg(
        F.collect_list("offset").alias("offsets")
    )
    return frames_df.sortWithinPartitions("file", "frame").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Only digests are shuffled, never payloads."""
    eligible_df = pages_df.filter(F.length("payload") >= MIN_REVISIT_BYTES)
    digests_df = materialize(
        eligible_df.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates_df = lookup_join(
        digests_df.drop("url"), originals_df.filter("copies > 1"), "digest"
    )
    return duplicates_df.filter("page_id != original.page_id").select(
        "page_id", "original"
    )


def _get_target_uri(page: dict) -> str:
    return quote(page["url"], safe=_URI_PUNCTUATION) or f"urn:page:{page['page_id']}"


def _build_record(page: dict, captured_at: str) -> dict:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    data = b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page["page_id"],
        "data": data,
    }


def _iter_frames(records: Iterable[dict], frame_bytes: int) -> Iterator[list[dict]]:
    """Group consecutive records into frames of roughly ``frame_bytes``, adding in-frame ``offset`` and ``length``."""
    frame, size = [], 0
    for record in records:
        frame.append(record | {"offset": size, "length": len(record["data"])})
        size += len(record["data"])
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    folder: str, file_name: str, frames: Iterable[list[dict]]
) -> Iterator[list[dict]]:
    """Write one file, yielding each frame's index entries as it is written."""
    compressor = zstandard.ZstdCompressor()
    seek_entries = []
    with new_file(f"{folder}/{file_name}") as file:
        for frame_index, frame in enumerate(frames):
            data = b"".join(record["data"] for record in frame)
            compressed = compressor.compress(data)
            file.write(compressed)
            seek_entries.append(
                struct.pack(
                    _SEEK_ENTRY, len(compressed), len(data), _compute_checksum(data)
                )
            )
            yield [
                record | {"file": file_name, "frame": frame_index} for record in frame
            ]
        table = b"".join(seek_entries) + struct.pack(
            _SEEK_FOOTER, len(seek_entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        file.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)


def _read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Return the file offset, compressed size and checksum of each frame."""
    footer_bytes = struct.calcsize(_SEEK_FOOTER)
    table_end = file.size() - footer_bytes
    n_frames, _, magic = (
        struct.unpack(_SEEK_FOOTER, file.read_at(footer_bytes, table_end))
        if table_end >= 0
        else (0, 0, 0)
    )
    table_bytes = n_frames * struct.calcsize(_SEEK_ENTRY)
    if magic != _SEEKABLE_MAGIC or table_bytes > table_end:
        raise CorruptFileError("a bundle does not end with a seek table")
    entries = list(
        struct.iter_unpack(
            _SEEK_ENTRY, file.read_at(table_bytes, table_end - table_bytes)
        )
    )
    frame_ends = accumulate(size for size, _, _ in entries)
    return [
        (end - size, size, checksum)
        for end, (size, _, checksum) in zip(frame_ends, entries, strict=True)
    ]


def _read_frame(
    file: pa.NativeFile, offset: int, compressed_size: int, checksum: int
) -> bytes:
    try:
        data = zstandard.decompress(file.read_at(compressed_size, offset))
    except zstandard.ZstdError as error:
        raise CorruptFileError(
            f"the frame at byte {offset} cannot be unpacked"
        ) from error
    if _compute_checksum(data) != checksum:
        raise CorruptFileError(
            f"the frame at byte {offset} does not match its checksum"
        )
    return data


def _compute_checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Parse the WARC or HTTP header at ``offset`` and return its fields and the body offset."""
    end = data.index(_BLANK_LINE, offset)
    lines = data[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_record(data: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(data, offset)
    http_fields, payload_start = _parse_header(data, block_start)
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = data[payload_start : block_start + int(fields["Content-Length"])]
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise CorruptFileError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
