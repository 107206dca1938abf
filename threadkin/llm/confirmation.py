"""Verify candidate clusters with exact Jaccard similarity on full shingle sets, in tiles of bounded size.

A small cluster fits in one tile, so each text is shuffled once instead of once per candidate pair.
Large clusters are processed in three steps:

1. Split the cluster into bands and replicate its most central documents to every band as anchors. This
   links large groups of near-duplicates in linear time. The largest component is the cluster's core.
2. Prune documents that have too many unique shingles to reach the threshold, such as pages that share
   a template and little else.
3. Compare the documents still outside the core with all remaining documents, band by band.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.llm.batches import slice_batches
from threadkin.llm.frames import broadcast_if_small
from threadkin.llm.linking import (
    all_bands,
    link_within_tiles,
    merge_components,
    assign_band,
)
from threadkin.llm.shingles import intersection_sizes, shingle_set
from threadkin.operators.joins import lookup_join
from threadkin.operators.ranking import top_per_group
from threadkin.storage.scratch import materialize

# Shingle budget per band. Bands hold fewer documents than usual if they would otherwise exceed it.
_BAND_SHINGLES = 500_000

_ANCHORS = 8

# The first step relies on anchors rather than band size, so it uses smaller bands, which cost less per document.
_FIRST_BANDS_PER_BAND = 4


class JaccardVerifier:
    """Link documents whose shingle sets reach the Jaccard ``threshold``, comparing them in bands of ``band_size``."""

    def __init__(
        self, corpus: DataFrame, threshold: float, shingle_size: int, band_size: int
    ):
        self._corpus = corpus
        self._words = shingle_size
        self._band_size = band_size
        self._threshold = Fraction(threshold).limit_denominator(10_000)

    def links(self, members: DataFrame) -> DataFrame:
        """Return links that span the verified components of each cluster.

        ``members`` must be materialized and have ``doc_id``, ``cluster``, ``n_shingles`` and ``centrality``.
        """
        anchored = self._compared(
            materialize(self._anchored_tiles(members)), [F.desc("is_anchor")]
        )
        links = anchored.select("doc_id", "other_id")
        split_members = materialize(
            _find_split_clusters(
                anchored.filter(F.col("tile") == _tile_key(assign_band("bands")))
            )
        )
        if split_members.isEmpty():
            return links
        grid = materialize(
            self._stray_tiles(materialize(self._without_loners(split_members)))
        )
        return (
            links
            if grid.isEmpty()
            else links.union(self._compared(grid).select(*links.columns))
        )

    def _anchored_tiles(self, members: DataFrame) -> DataFrame:
        n_bands = self._bands(F.count("*") * _FIRST_BANDS_PER_BAND, F.sum("n_shingles"))
        large_clusters = (
            members.groupBy("cluster").agg(n_bands.alias("bands")).filter("bands > 1")
        )
        anchors = top_per_group(
            members, ["cluster"], ["centrality desc", "doc_id"], _ANCHORS
        )
        large_clusters = large_clusters.join(
            anchors.groupBy("cluster").agg(F.collect_list("doc_id").alias("anchors")),
            "cluster",
        )
        doc_bands = F.when(F.col("is_anchor"), all_bands("bands")).otherwise(
            F.array(assign_band("bands"))
        )
        return (
            lookup_join(members, large_clusters, "cluster", "left")
            .withColumn("is_anchor", F.array_contains("anchors", F.col("doc_id")))
            .fillna({"bands": 1, "is_anchor": False})
            .withColumn("band", F.explode(doc_bands))
            .select(
                _tile_key(F.col("band")).alias("tile"),
                "doc_id",
                "cluster",
                "n_shingles",
                "bands",
                "is_anchor",
            )
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents that cannot reach the threshold.

        The fraction of a document's shingles that also occur in other documents is an upper bound on its similarity.
        """
        shingle_size = self._words

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingle_sets = [
                    shingle_set(text, shingle_size)
                    for text in batch["text"].to_pylist()
                ]
                shingles, first_idx, doc_freqs = np.unique(
                    np.concatenate(shingle_sets), return_index=True, return_counts=True
                )
                doc_ids = np.repeat(
                    batch["doc_id"].to_numpy(),
                    [len(doc_shingles) for doc_shingles in shingle_sets],
                )[first_idx]
                yield pa.record_batch(
                    {
                        "shingle": shingles.view(np.int64),
                        "doc_id": doc_ids,
                        "holders": doc_freqs,
                    }
                )

        unshared_counts = (
            self._with_texts(members.select("doc_id"))
            .mapInArrow(
                count_doc_frequencies, "shingle long, doc_id long, holders long"
            )
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("unshared"))
        )
        n_shared = F.col("n_shingles") - F.zeroifnull("unshared")
        can_link = (
            self._threshold.denominator * n_shared
            >= self._threshold.numerator * F.col("n_shingles")
        )
        return (
            members.join(unshared_counts, "doc_id", "left")
            .filter(can_link)
            .drop("unshared")
        )

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile grid that pairs each band of a cluster's non-core documents with each band of its members."""
        is_non_core = F.col("is_stray")
        grid_sizes = members.groupBy("cluster").agg(
            self._bands(
                F.count_if(is_non_core), F.sum(F.when(is_non_core, F.col("n_shingles")))
            ).alias("rows"),
            self._bands(F.count("*"), F.sum("n_shingles")).alias("columns"),
        )
        column_tiles = F.transform(
            all_bands("rows"), lambda row: _tile_key(row, assign_band("columns"))
        )
        row_tiles = F.transform(
            all_bands("columns"), lambda column: _tile_key(assign_band("rows"), column)
        )
        tiles = F.explode(
            F.when(is_non_core, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        )
        return lookup_join(
            members, grid_sizes.filter(F.col("rows") > 0), "cluster"
        ).select(tiles.alias("tile"), "doc_id")

    def _bands(self, n_docs: Column, n_shingles: Column) -> Column:
        return F.ceil(F.greatest(n_docs / self._band_size, n_shingles / _BAND_SHINGLES))

    def _with_texts(self, materialized_df: DataFrame) -> DataFrame:
        return self._corpus.join(broadcast_if_small(materialized_df), "doc_id")

    def _compared(self, tiles: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
        shingle_size = self._words
        threshold = self._threshold

        def find_tile_components(_: int, texts: list[str]) -> np.ndarray:
            intersection = intersection_sizes(
                [shingle_set(text, shingle_size) for text in texts]
            )
            union = (
                intersection.diagonal()[:, None]
                + intersection.diagonal()
                - intersection
            )
            is_similar = (
                threshold.denominator * intersection >= threshold.numerator * union
            )
            return merge_components(np.arange(len(texts)), *np.nonzero(is_similar))

        return materialize(
            link_within_tiles(
                self._with_texts(tiles), "text", find_tile_components, order
            )
        )


def _find_split_clusters(linked: DataFrame) -> DataFrame:
    """Return the members of clusters with multiple bands and components, flagging non-core ones as ``is_stray``."""
    multi_band = linked.filter("bands > 1")
    components = multi_band.groupBy("cluster", "other_id").count().groupBy("cluster")
    cores = components.agg(
        F.max(F.struct("count", "other_id"))["other_id"].alias("core"),
        F.count("*").alias("parts"),
    )
    split_members = lookup_join(multi_band, cores.filter("parts > 1"), "cluster")
    return split_members.selectExpr(
        "doc_id", "cluster", "n_shingles", "other_id != core AS is_stray"
    )


def _tile_key(*band_indices: Column) -> Column:
    return F.xxhash64("cluster", *band_indices)
