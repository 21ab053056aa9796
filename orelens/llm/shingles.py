"""Word shingling and exact pairwise Jaccard comparison within a block of shingle sets."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orelens.llm.words import hash_ngrams, hash_words

_FEATURES_PER_PRODUCT = 4_096


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Fewer than ``size`` words form one shingle."""
    word_hashes, offsets = hash_words(texts)
    shingles = hash_ngrams(word_hashes, size)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= size:
            text_shingles = np.sort(shingles[start : end - size + 1])
            sets.append(text_shingles[_run_start_mask(text_shingles)])
        else:
            sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
    return sets


def shared_features(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted features that occur in more than one set."""
    features = np.sort(np.concatenate(sets))
    duplicates = features[~_run_start_mask(features)]
    return duplicates[_run_start_mask(duplicates)]


def adjacency_matrix(
    sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking pairs with a Jaccard similarity of at least ``threshold``.

    ``sizes`` holds the original set sizes. ``sets`` may instead hold symmetric differences from a
    common reference set, since that preserves pairwise Hamming distances. The diagonal is undefined.
    """
    lengths = np.array(list(map(len, sets)))
    distances = lengths[:, None] + lengths - 2 * intersection_sizes(sets)
    union_sizes = (sizes[:, None] + sizes + distances) // 2
    return (
        union_sizes - distances
    ) * threshold.denominator >= union_sizes * threshold.numerator


def label_components(
    sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of ``adjacency_matrix``."""
    adjacency = adjacency_matrix(sets, sizes, threshold)
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes via incidence matrix products. The diagonal is undefined."""
    features = np.concatenate(sets)
    order = np.argsort(features)
    is_first = _run_start_mask(features[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(_run_start_mask(columns // _FEATURES_PER_PRODUCT))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        chunk_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sets), chunk_columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], chunk_columns] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start
