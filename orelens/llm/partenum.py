"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for exact set-similarity joins.

Sets are grouped into size bands. Within a band, a Jaccard threshold bounds the Hamming distance
between two similar sets. The feature domain is split into partitions of three parts each, and every
pair of parts in a partition yields a signature: the hash of the set's features in those parts. At
least two differing features are needed to change all signatures of a partition.

Each band uses twice as many partitions as this bound requires. The extra partitions let a set drop
its least selective signatures, those that are empty or only cover boilerplate, which would produce
false candidate pairs. All sets order signatures the same way, so similar sets still share one.
"""

from fractions import Fraction
from itertools import combinations

import numpy as np

from orelens.llm.words import GOLDEN_RATIO_64, mix64

_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_PARTS), _PARTS - 1)))

# A signature's high bits decrease with its rare-feature count, so selective signatures sort first.
_HASH_BITS = 60
_MAX_RARE_COUNT = 7
# Signatures at or above this value cover no rare features, so any number of sets may share them.
FIRST_COMMON_SIGNATURE = _MAX_RARE_COUNT << _HASH_BITS


def compute_signatures(
    features: np.ndarray, is_rare: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the signatures of a non-empty set of 64-bit features.

    Two sets with a Jaccard similarity of at least ``threshold`` share at least one signature. This
    holds for any choice of rare features, as long as it is the same for both sets. Band b covers
    set sizes with bit length b, and a pair is matched in the band of its larger set.
    """
    size = len(features)
    max_match_size = size * threshold.denominator // threshold.numerator
    prefixes = []
    for band in range(size.bit_length(), max_match_size.bit_length() + 1):
        max_band_size = (1 << band) - 1
        num_partitions = _max_hamming_distance(2 * max_band_size, threshold) + 1
        max_distance = _max_hamming_distance(
            size + min(max_match_size, max_band_size), threshold
        )
        prefixes.append(
            _select_signature_prefix(
                _enumerate_signatures(features, is_rare, band, num_partitions),
                max_distance,
            )
        )
    return np.concatenate(prefixes)


def _max_hamming_distance(combined_size: int, threshold: Fraction) -> int:
    numerator = threshold.numerator
    denominator = threshold.denominator
    return combined_size * (denominator - numerator) // (denominator + numerator)


def _enumerate_signatures(
    features: np.ndarray, is_rare: np.ndarray, band: int, num_partitions: int
) -> np.ndarray:
    """Return all signatures, with one row per subset of parts and one column per partition."""
    num_cells = _PARTS * num_partitions
    cell_ids = (((features >> 32) * np.uint64(num_cells)) >> 32).view(np.int64)
    cell_hashes = mix64(
        np.arange(num_cells, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(band)
    )
    np.add.at(cell_hashes, cell_ids, features)
    hashes = mix64(cell_hashes.reshape(_PARTS, -1)[_SUBSETS].sum(axis=1)) >> (
        64 - _HASH_BITS
    )
    rare_counts = (
        np.bincount(cell_ids[is_rare], minlength=num_cells)
        .reshape(_PARTS, -1)[_SUBSETS]
        .sum(axis=1)
    )
    return (np.maximum(_MAX_RARE_COUNT - rare_counts, 0) << _HASH_BITS) | hashes.view(
        np.int64
    )


def _select_signature_prefix(signatures: np.ndarray, max_distance: int) -> np.ndarray:
    """Select the shortest prefix, by value, that guarantees a match within ``max_distance``.

    One differing feature can change all but one of a partition's signatures. The distance needed to
    change the entire prefix therefore grows by one at each partition's minimum signature and by one
    at its maximum. The smallest signature shared by two similar sets is then in both prefixes.
    """
    distance_steps = np.concatenate([signatures.min(axis=0), signatures.max(axis=0)])
    return signatures[
        signatures <= np.partition(distance_steps, max_distance)[max_distance]
    ]
