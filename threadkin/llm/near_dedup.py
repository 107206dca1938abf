"""Detect near-duplicate documents with a chosen-path similarity join on word shingle sets.

1. Compute each text's shingle set and MinHash signature, and deduplicate identical sets.
2. Cluster the candidates with a chosen-path forest (``chosen_path.py``).
3. Verify the clusters against the full shingle sets (``confirmation.py``).
4. Compute the connected components of the verified links.

Pairs below the threshold are never linked directly. Pairs at the threshold are found with the forest's recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from threadkin.llm.batches import slice_batches
from threadkin.llm.chosen_path import ChosenPathForest, find_candidate_links
from threadkin.llm.confirmation import JaccardVerifier
from threadkin.llm.frames import broadcast_if_small, deduplicate_by_id, select_texts
from threadkin.llm.linking import connected_components
from threadkin.llm.shingles import minhash_signature, shingle_set
from threadkin.operators.joins import lookup_join
from threadkin.storage.scratch import materialize

SHINGLE_WORDS = 5
DEFAULT_FOREST = ChosenPathForest(threshold=0.8)


def find_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = DEFAULT_FOREST,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is at least the
    forest's threshold. Each shingle has ``shingle_size`` words. The smallest id in each component is kept.

    Null, empty and blank texts have no shingles and are never linked. Null ids are dropped and
    duplicate ids count once (see ``deduplicate_by_id``). Other columns are ignored, and an empty
    input produces no rows.
    """
    shingle_counts, roots = _group_duplicates(
        select_texts(deduplicate_by_id(docs)), forest, shingle_size
    )
    return shingle_counts.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = DEFAULT_FOREST,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    _, roots = _group_duplicates(select_texts(docs), forest, shingle_size)
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(roots.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")


def _group_duplicates(
    corpus: DataFrame, forest: ChosenPathForest, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle count of every document and the component ``root`` of each duplicate to drop."""
    sketches = materialize(_compute_sketches(corpus, shingle_size))
    non_empty = sketches.filter("n_shingles > 0")
    fingerprints = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("holders")
    )
    exact_matches = lookup_join(
        non_empty.select("fingerprint", "doc_id"),
        fingerprints.filter("holders > 1"),
        "fingerprint",
    )
    exact_matches = materialize(
        exact_matches.filter("doc_id != other_id").select("doc_id", "other_id")
    )

    distinct_sketches = non_empty.join(
        broadcast_if_small(exact_matches.select("doc_id")), "doc_id", "left_anti"
    )
    candidates, centrality = find_candidate_links(
        distinct_sketches.select("doc_id", "tokens", "sketch"), forest
    )
    shingle_counts = sketches.select("doc_id", "n_shingles")
    members = (
        connected_components(candidates)
        .toDF("doc_id", "cluster")
        .join(shingle_counts, "doc_id")
        .join(centrality, "doc_id")
    )
    verified_links = JaccardVerifier(
        corpus, forest.threshold, shingle_size, forest.leaf_size
    ).links(materialize(members))
    return shingle_counts, connected_components(
        verified_links.union(exact_matches)
    ).filter("doc_id != root")


def _compute_sketches(corpus: DataFrame, shingle_size: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingle_set(text, shingle_size) for text in batch["text"].to_pylist()
            ]
            signatures = [minhash_signature(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "tokens": [signature.tobytes() for signature in signatures],
                    "sketch": [
                        signature.astype(np.uint8).tobytes() for signature in signatures
                    ],
                }
            )

    return corpus.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, fingerprint binary, tokens binary, sketch binary",
    )
