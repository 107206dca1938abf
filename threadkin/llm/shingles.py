"""Word shingle sets, MinHash signatures, and exact pairwise intersection sizes for a bounded group of sets."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

MINHASHES = 128

_SHINGLES_PER_STEP = 1024
_MATRIX_CELLS = 1 << 22


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_SEEDS = (
    splitmix64(np.arange(1, 2 * MINHASHES + 1, dtype=np.uint64))
    .astype(np.uint32)
    .reshape(2, MINHASHES, 1)
)
_MULTIPLIERS = _SEEDS[0] | np.uint32(1)
_ADDENDS = _SEEDS[1]


def shingle_set(text: str, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams, or one hash if it has fewer than n words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with no words gives an empty array.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - ngram_size + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(ngram_size, len(word_hashes))):
        shingles = splitmix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each of ``MINHASHES`` fixed permutations."""
    hashes = splitmix64(shingles).astype(np.uint32)
    signature = np.full(MINHASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        permuted = _MULTIPLIERS * hashes[start : start + _SHINGLES_PER_STEP]
        permuted += _ADDENDS
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes as the incidence matrix of shared elements times its transpose."""
    sizes = [len(elements) for elements in sets]
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    mask = is_shared[element_ids]
    row = np.repeat(np.arange(len(sets)), sizes)[mask]
    column = np.cumsum(is_shared)[element_ids[mask]] - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = int(is_shared.sum())
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_size):
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + chunk_size)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
