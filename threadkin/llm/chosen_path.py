"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen 2018).

Each tree node samples, on average, 1 / threshold MinHash positions and assigns every document to one
child per sampled position, based on its token at that position. Two documents at the threshold are thus
expected to share one child at every level, while less similar ones diverge. Small nodes use all-pairs
sketch comparison, and independent trees are added until the target recall is reached.

Spark splits a node until it fits in one task, and that task builds the rest of the subtree locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.llm.linking import (
    all_bands,
    link_within_tiles,
    merge_components,
    assign_band,
)
from threadkin.llm.shingles import MINHASHES, splitmix64
from threadkin.operators.joins import build_key_filter, lookup_join
from threadkin.storage.scratch import materialize

# Tree levels traversed map-side before a shuffle computes the node sizes.
_LEVELS_PER_PASS = 3

# The initial tree count meets the target recall for leaves this deep. Nearly all leaves are reached in one pass.
_DESIGN_DEPTH = 3 * _LEVELS_PER_PASS


@dataclass(frozen=True)
class ChosenPathForest:
    """Parameters of a Chosen Path forest.

    A pair with similarity ``threshold`` is found with probability ``recall``; more similar pairs have higher recall.
    Nodes with up to ``leaf_size`` documents are compared exhaustively, and those up to ``task_size`` run in one task.
    """

    threshold: float
    recall: float = 0.9999
    leaf_size: int = 256
    task_size: int = 16_384

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and 1 < self.leaf_size <= self.task_size
        ):
            raise ValueError(
                "threshold must be in [0.5, 1], recall in (0, 1) and leaf_size in (1, task_size]"
            )

    @property
    def second_draw(self) -> float:
        """Probability that a node samples a second MinHash position. The first is always sampled."""
        return 1 / self.threshold - 1

    @property
    def trees(self) -> int:
        """Initial number of trees that every document is assigned to."""
        return self.trees_for(_DESIGN_DEPTH)

    def trees_for(self, depth: int) -> int:
        """Return the number of trees needed to reach the target recall at ``depth``.

        Uses the extinction probability of a pair's shared paths, from the branching process's generating function.
        """
        p_extinct = 0.0
        for _ in range(depth):
            p_branch_miss = 1 - self.threshold * (1 - p_extinct)
            p_extinct = p_branch_miss * (1 - self.second_draw * (1 - p_branch_miss))
        return (
            math.ceil(math.log(0.9 * (1 - self.recall), p_extinct)) if p_extinct else 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch positions for a candidate pair. This cutoff uses 10% of the false negative budget."""
        p = self.threshold
        pmf = (
            math.comb(MINHASHES, k) * p**k * (1 - p) ** (MINHASHES - k)
            for k in range(MINHASHES + 1)
        )
        return sum(tail <= 0.1 * (1 - self.recall) for tail in accumulate(pmf))


def find_candidate_links(
    sketches: DataFrame, forest: ChosenPathForest
) -> tuple[DataFrame, DataFrame]:
    """Return links connecting all candidate pairs, and each document's ``centrality`` (total first-pass node size).

    ``sketches`` is a materialized DataFrame of ``doc_id``, its MinHash ``tokens``, and their low bytes as ``sketch``.

    A pair is more likely to be separated the deeper its leaves are, so each document is added to more trees
    until it is in as many as its deepest leaf requires.
    """
    roots = F.sequence(F.col("grown") + 1, F.col("wanted")).cast("array<long>")
    active = sketches.withColumns({"grown": F.lit(0), "wanted": F.lit(forest.trees)})
    assignments = _descend(active.withColumn("nodes", roots), forest)
    centrality = assignments.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    links, depths = _search_trees(assignments, sketches, forest)
    while (
        max_depth := depths.agg(F.zeroifnull(F.max("depth"))).first()[0]
    ) > _DESIGN_DEPTH:
        deep_docs = (
            depths.filter(F.col("depth") > _DESIGN_DEPTH)
            .groupBy("doc_id")
            .agg(F.max("depth").alias("depth"))
        )
        required_trees = F.lit(
            [forest.trees_for(depth) for depth in range(max_depth + 1)]
        )[F.col("depth")]
        active = (
            active.join(deep_docs, "doc_id")
            .withColumn("grown", F.col("wanted"))
            .withColumn("wanted", required_trees)
        )
        active = materialize(active.filter("wanted > grown").drop("depth"))
        if active.isEmpty():
            break
        new_links, depths = _search_trees(
            _descend(active.withColumn("nodes", roots), forest), active, forest
        )
        links = links.union(new_links)
    return links, centrality


def _search_trees(
    assignments: DataFrame, sketches: DataFrame, forest: ChosenPathForest
) -> tuple[DataFrame, DataFrame]:
    """Search below the first-pass nodes and return the links found and each ``depth`` a document reached.

    Large clusters of near-duplicates never split, so the members of a large node are also compared to a pivot.
    Members that match the pivot are linked through it and need not be compared with each other. Once few
    outliers remain, they are compared with the rest band by band, completing the node in time linear in its size.
    """
    tiles = []
    links = []
    depths = []
    active = sketches
    depth = _LEVELS_PER_PASS
    while True:
        small_nodes = assignments.filter(F.col("size") <= forest.task_size).selectExpr(
            "node AS tile", "doc_id"
        )
        tiles.append(small_nodes.withColumn("depth", F.lit(depth)))
        large_nodes = assignments.filter(F.col("size") > forest.task_size)
        if large_nodes.isEmpty():
            break
        active = materialize(build_key_filter(large_nodes, "doc_id")(active))
        compared = _compare_to_pivots(large_nodes, active, forest)
        resolved = compared.filter(F.col("strays") <= forest.task_size)
        links.append(resolved.filter("near").selectExpr("doc_id", "pivot AS other_id"))
        tiles.append(
            _stray_tiles(resolved.filter("strays > 0"), forest).withColumn(
                "depth", F.lit(depth)
            )
        )
        unresolved = compared.filter(F.col("strays") > forest.task_size)
        if unresolved.isEmpty():
            break
        nodes = unresolved.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
        assignments = _descend(active.join(nodes, "doc_id"), forest)
        depth = depth + _LEVELS_PER_PASS
        depths.append(nodes.select("doc_id", F.lit(depth).alias("depth")))

    subtrees = reduce(DataFrame.union, tiles).join(
        sketches.select("doc_id", "sketch"), "doc_id"
    )
    search = partial(search_subtree, forest, forest.min_agreement)
    tile_links = link_within_tiles(subtrees, "sketch", search, counters=["depth"]).drop(
        "tile"
    )
    tile_links = materialize(
        tile_links.filter(f"doc_id != other_id OR depth > {_DESIGN_DEPTH}")
    )
    return (
        reduce(DataFrame.union, links, tile_links.select("doc_id", "other_id")),
        reduce(DataFrame.union, depths, tile_links.select("doc_id", "depth")),
    )


def search_subtree(
    forest: ChosenPathForest,
    floor: int,
    root: int,
    members: list[bytes],
    depths: np.ndarray | None = None,
) -> np.ndarray:
    """Label each sketch in node ``root`` with the lowest index in its connected component.

    Candidate pairs are linked if they match on at least ``floor`` bytes. If ``depths`` is given, each entry
    is incremented in place by the maximum number of levels that its sketch descends.
    """
    sketches = _decode_matrix(members, np.uint8)
    labels = np.arange(len(members))
    levels = np.zeros(len(members), np.int32)

    def find_matches(
        left_rows: np.ndarray, right_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        right_sketches = sketches[right_rows]
        agreement = np.array(
            [
                (right_sketches == sketch).sum(axis=1, dtype=np.uint8)
                for sketch in sketches[left_rows]
            ],
            ndmin=2,
        )
        left_idx, right_idx = np.nonzero(agreement >= floor)
        return left_rows[left_idx], right_rows[right_idx]

    stack = [(np.int64(root).view(np.uint64), labels, 0)]
    while stack:
        node, rows, level = stack.pop()
        outliers = rows[1:]
        if len(rows) > forest.leaf_size:
            pivot, matches = find_matches(rows[:1], rows)
            labels = merge_components(labels, pivot, matches)
            outliers = np.setdiff1d(rows, matches, assume_unique=True)
        if len(outliers) <= forest.leaf_size:
            labels = merge_components(labels, *find_matches(outliers, rows))
            continue
        levels[rows] = np.maximum(levels[rows], level + 1)
        rows, children = _assign_child_nodes(
            rows, np.full(len(rows), node), sketches, forest
        )
        order = np.argsort(children, kind="stable")
        children, starts = np.unique(children[order], return_index=True)
        for child, child_rows in zip(
            children, np.split(rows[order], starts[1:]), strict=True
        ):
            if (labels[child_rows] != labels[child_rows[0]]).any():
                stack.append((child, child_rows, level + 1))
    if depths is not None:
        depths += levels
    return labels


def _assign_child_nodes(
    rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, forest: ChosenPathForest
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ``rows`` of ``tokens`` to children of their ``nodes``. A node's hash determines its sampled positions."""
    hashes = splitmix64(nodes)
    has_second_draw = hashes / 2.0**64 < forest.second_draw
    rows = np.append(rows, rows[has_second_draw])
    hashes = np.append(hashes, splitmix64(~nodes[has_second_draw]))
    return (
        rows,
        splitmix64(hashes)
        + tokens[rows, (hashes % np.uint64(MINHASHES)).astype(np.intp)],
    )


def _descend(docs: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Expand each document's ``nodes`` by one pass, dropping singleton nodes and adding ``size`` and ``pivot``."""

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _decode_matrix(batch["tokens"].to_pylist(), np.uint32)
            rows = np.repeat(
                np.arange(batch.num_rows), batch["nodes"].value_lengths().to_numpy()
            )
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            for _ in range(_LEVELS_PER_PASS):
                rows, nodes = _assign_child_nodes(rows, nodes, tokens, forest)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows), "node": nodes.view(np.int64)}
            )

    members = materialize(
        docs.select("doc_id", "tokens", "nodes").mapInArrow(
            expand_nodes, "doc_id long, node long"
        )
    )
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    return materialize(lookup_join(members, node_stats.filter("size > 1"), "node"))


def _compare_to_pivots(
    large_nodes: DataFrame, sketches: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Add ``near`` (whether a member matches its node's pivot) and ``strays`` (the node's count of non-matches)."""
    min_agreement = forest.min_agreement

    def flag_pivot_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_sketches, pivot_sketches = (
                _decode_matrix(batch[name].to_pylist(), np.uint8)
                for name in ("sketch", "pivot_sketch")
            )
            is_match = pa.array(
                (doc_sketches == pivot_sketches).sum(axis=1) >= min_agreement
            )
            yield batch.select(["node", "doc_id", "size", "pivot"]).append_column(
                "near", is_match
            )

    pairs = large_nodes.join(sketches.select("doc_id", "sketch"), "doc_id")
    pairs = pairs.join(
        sketches.selectExpr("doc_id AS pivot", "sketch AS pivot_sketch"), "pivot"
    )
    compared = materialize(
        pairs.mapInArrow(
            flag_pivot_matches,
            "node long, doc_id long, size long, pivot long, near boolean",
        )
    )
    outlier_counts = compared.groupBy("node").agg(
        F.count_if(~F.col("near")).alias("strays")
    )
    return materialize(lookup_join(compared, outlier_counts, "node"))


def _stray_tiles(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    bands = F.when(F.col("near"), F.array(assign_band("bands"))).otherwise(
        all_bands("bands")
    )
    banded = members.withColumn(
        "bands", F.ceil(F.col("size") / forest.task_size)
    ).withColumn("band", F.explode(bands))
    return banded.select(F.xxhash64("node", "band").alias("tile"), "doc_id")


def _decode_matrix(rows: list[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, MINHASHES)
