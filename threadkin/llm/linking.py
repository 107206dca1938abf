"""Group similar documents into connected components, first within tiles of bounded size and then across tiles."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from threadkin.llm.batches import slice_batches
from threadkin.llm.frames import broadcast_if_small, repartition_for_compute
from threadkin.storage.scratch import materialize


def assign_band(n_bands_col: str) -> Column:
    """Assign a document to one of its group's bands by hashing ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), F.col(n_bands_col))


def all_bands(n_bands_col: str) -> Column:
    """Return an array of all band indices, for a document that must be compared with its whole group."""
    return F.sequence(F.lit(0).cast("long"), F.col(n_bands_col) - 1)


def link_within_tiles(
    tiles: DataFrame,
    content: str,
    grouped: Callable[..., np.ndarray],
    order: Sequence[Column] = (),
    counters: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's ``content`` with ``other_id``, the first document of its component within its ``tile``.

    ``grouped`` receives a tile id and the tile's contents, sorted by ``order`` and id, and returns for each row
    the index of the first row in its component. As a result, n documents produce n links however similar they are.
    It also receives the tile's values for each column in ``counters``, as an array that it may update in place.
    Callers are responsible for bounding the tile size.
    """
    passthrough_schema = tiles.drop(content).schema

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(slice_batches(batches, content)):
            tile_ids, contents = table["tile"].to_numpy(), table[content].to_pylist()
            bounds = pairwise(
                [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1), len(tile_ids)]
            )
            counts = [table[name].to_numpy().copy() for name in counters]
            tile_args = (
                (start, [values[start:end] for values in (contents, *counts)])
                for start, end in bounds
            )
            roots = np.concatenate(
                [start + grouped(tile_ids[start], *args) for start, args in tile_args]
            )
            for name, values in zip(counters, counts, strict=True):
                table = table.set_column(
                    table.schema.get_field_index(name),
                    table.field(name),
                    pa.array(values),
                )
            yield from table.select(passthrough_schema.names).append_column(
                "other_id", table["doc_id"].take(roots)
            ).to_batches()

    sorted_tiles = repartition_for_compute(tiles, "tile").sortWithinPartitions(
        "tile", *order, "doc_id"
    )
    return sorted_tiles.mapInArrow(
        link_partition,
        StructType([*passthrough_schema, StructField("other_id", LongType())]),
    )


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's component root after linking ``left[i]`` to ``right[i]``, using vectorized union-find."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``root``, the smallest reachable id, for each document that is linked to another.

    Each iteration points every document at its smallest neighbor, applies one step of pointer jumping, and
    rewires the other links along those pointers (Liu and Tarjan 2019). The link count never grows, long chains
    converge in few iterations, and a root's links are combined map-side before each iteration's single shuffle.
    """
    links = materialize(_orient_links(links).distinct())
    root = F.coalesce(F.min("other_id"), "doc_id")
    needs_update = F.expr(
        "min(other_id) < max(other_id) OR count(other_id) BETWEEN 1 AND count(*) - 1"
    )
    while True:
        links_by_doc = links.union(links.selectExpr("other_id", "NULL")).groupBy(
            "doc_id"
        )
        pointers = materialize(
            links_by_doc.agg(root.alias("root"), needs_update.alias("unsettled"))
        )
        unconverged = pointers.filter("unsettled").drop("unsettled")
        if unconverged.isEmpty():
            return pointers.drop("unsettled")
        unconverged = broadcast_if_small(unconverged)
        updated_links = (
            links.join(unconverged.toDF("doc_id", "own"), "doc_id", "left")
            .join(unconverged.toDF("other_id", "onward"), "other_id", "left")
            .selectExpr(
                "if(own < other_id, own, doc_id) AS doc_id",
                "coalesce(onward, other_id) AS other_id",
            )
        )
        links = materialize(_orient_links(updated_links))


def _orient_links(links: DataFrame) -> DataFrame:
    """Orient each link from the larger id to the smaller and drop self-loops."""
    oriented = links.selectExpr(
        "greatest(doc_id, other_id) AS doc_id", "least(doc_id, other_id) AS other_id"
    )
    return oriented.filter("doc_id != other_id")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``tile`` so that no tile is split across output tables."""
    buffer, buffered_tile = [], None
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start or (buffer and buffered_tile != tile_ids[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
        buffered_tile = tile_ids[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)
