import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS_BY_ID,
    make_docs_df,
    make_edge_case_df,
    make_random_text,
)
from tests.support import to_multiset
from threadkin.llm import confirmation, queries
from threadkin.llm.chosen_path import (
    ChosenPathForest,
    find_candidate_links,
    search_subtree,
)
from threadkin.llm.linking import connected_components, merge_components
from threadkin.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from threadkin.llm.shingles import intersection_sizes, minhash_signature, shingle_set
from threadkin.storage.scratch import materialize


def reference_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    """Group near-duplicates using the exact Jaccard similarity of every document pair that shares a shingle."""
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if roots[a] != roots[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = reference_duplicate_groups(sample_texts, 85)
    assert any(not is_kept for *_, is_kept in expected)
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(300):
        words = make_random_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 89 - seed % 2])]
    result_df = find_near_duplicates(
        make_docs_df(spark, texts), ChosenPathForest(0.85)
    ).filter("NOT kept")
    assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
        (doc_id + 1, doc_id) for doc_id in range(0, 600, 4)
    )


def test_groups_exceeding_leaf_size_match_brute_force(strained):
    rng = random.Random(3)
    texts = [apply_random_edits(make_random_text(1, 300), 1, rng) for _ in range(120)]
    texts += [
        apply_random_edits(make_random_text(2, 150), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    texts += [
        make_random_text(3, 60) + " " + make_random_text(100 + seed, 25)
        for seed in range(80)
    ]
    texts += [make_random_text(4, 200)] * 50
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_docs_df(strained, texts),
        ChosenPathForest(0.85, leaf_size=16, task_size=32),
    )
    assert to_multiset(result_df) == to_multiset(
        reference_duplicate_groups(dict(enumerate(texts)), 85)
    )


def test_subtree_search_finds_pairs_and_merges_dense_cluster():
    rng = np.random.default_rng(5)
    forest = ChosenPathForest(0.85, leaf_size=16)
    sketches = rng.integers(0, 256, (900, 128), np.uint8)
    sketches[1:600:2] = np.where(
        rng.random((300, 128)) < 0.85, sketches[:600:2], sketches[1:600:2]
    )
    sketches[600:] = np.where(
        rng.random((300, 128)) < 0.95, sketches[600], sketches[600:]
    )
    sketch_bytes = [sketch.tobytes() for sketch in sketches]
    labels_by_tree = [
        search_subtree(forest, forest.min_agreement, root, sketch_bytes)
        for root in range(-7, forest.trees - 7)
    ]
    assert np.min(labels_by_tree, axis=0).tolist() == [
        min(i - i % 2, 600) for i in range(900)
    ]


def test_meets_target_recall_with_deep_trees(spark):
    # Most signature values come from one template, so nodes shrink slowly. Each pair differs in 8 of 128 positions.
    rng = np.random.default_rng(2)
    forest = ChosenPathForest(120 / 128, recall=0.85, leaf_size=2)
    n_pairs = 1000
    signatures = np.repeat(rng.random((n_pairs, 128)) < 0.17, 2, axis=0)
    signatures[1::2] ^= rng.random((n_pairs, 128)).argsort(axis=1) < 8
    rows = [
        (doc_id, signature.astype(np.uint32).tobytes(), signature.tobytes())
        for doc_id, signature in enumerate(signatures)
    ]
    sketches_df = materialize(
        spark.createDataFrame(rows, "doc_id long, tokens binary, sketch binary")
    )

    edges_df, _ = find_candidate_links(sketches_df, forest)

    component_ids = merge_components(
        np.arange(2 * n_pairs), *np.array(edges_df.collect()).T
    )
    assert len(set(component_ids)) > 0.9 * n_pairs
    assert np.mean(component_ids[::2] == component_ids[1::2]) >= forest.recall


def test_does_not_link_pages_sharing_only_boilerplate(spark, monkeypatch):
    texts = [
        f"{make_random_text(0, 80)} {make_random_text(seed, 16)}"
        for seed in range(1, 401)
    ]
    docs = make_docs_df(spark, [*texts, *(f"{text} more" for text in texts[:3])])
    tile_row_counts = []
    members_df = docs.selectExpr(
        "doc_id",
        "0L AS cluster",
        "size(split(text, ' ')) - 4L AS n_shingles",
        "1 AS centrality",
    )
    original_link_fn = confirmation.link_within_tiles
    monkeypatch.setattr(
        confirmation,
        "link_within_tiles",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_link_fn(tiles_df, *args),
    )

    edges = (
        confirmation.JaccardVerifier(docs, 0.85, 5, band_size=128)
        .links(materialize(members_df))
        .collect()
    )

    assert {tuple(sorted(edge)) for edge in edges if edge.doc_id != edge.other_id} == {
        (n, 400 + n) for n in range(3)
    }
    assert sum(tile_row_counts) < 1.5 * len(texts)


def test_handles_edge_cases(spark):
    docs = make_edge_case_df(spark)
    assert to_multiset(find_near_duplicates(docs)) == to_multiset(
        reference_duplicate_groups(EDGE_CASE_TEXTS_BY_ID, 80)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "root")) == to_multiset(
        (doc_id, "clash") for doc_id in EDGE_CASE_TEXTS_BY_ID if doc_id != 9
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_connected_components_of_shuffled_and_sorted_chains(spark):
    chains = [random.Random(1).sample(range(1000), 60), range(1000, 1100), [2000, 2001]]
    edges = [(5000, 5000), *(edge for chain in chains for edge in pairwise(chain))]
    components_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    assert to_multiset(components_df) == to_multiset(
        (doc_id, min(chain)) for chain in chains for doc_id in chain
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    estimates = []
    for seed in range(200):
        words = make_random_text(seed, 104).split()
        full_shingles, prefix_shingles = (
            shingle_set(" ".join(doc_words), 5) for doc_words in (words, words[:74])
        )
        assert intersection_sizes([full_shingles, prefix_shingles]).tolist() == [
            [100, 70],
            [70, 70],
        ]
        estimates.append(
            (
                minhash_signature(full_shingles) == minhash_signature(prefix_shingles)
            ).mean()
        )
    assert (
        np.mean(estimates) == pytest.approx(0.7, abs=0.01) and np.std(estimates) < 0.05
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathForest(1).trees
        == 1
        < ChosenPathForest(0.85, recall=0.9).trees
        < ChosenPathForest(0.85).trees
        < ChosenPathForest(0.6).trees
    )
    with pytest.raises(ValueError):
        ChosenPathForest(0.2)
