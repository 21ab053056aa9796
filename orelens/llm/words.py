"""Convert batches of text into arrays of 64-bit word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orelens.llm.tasks import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SLOTS_PER_KEY = 32


class BitmapFilter:
    """Fast approximate membership filter with one bit per hash slot and no false negatives."""

    def __init__(self, keys: np.ndarray):
        address_bits = max(_SLOTS_PER_KEY * len(keys), 1 << 16).bit_length()
        self._shift = 64 - address_bits
        self._bytes = np.zeros(1 << (address_bits - 3), np.uint8)
        np.bitwise_or.at(self._bytes, *self._address(keys))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._address(keys)
        return (self._bytes.take(byte_indices) & bit_masks) > 0

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> (self._shift + 3)).view(np.int64), 1 << (
            keys.astype(np.uint8) & 7
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(texts: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of each text within it.

    Texts are ASCII-lowercased and split on ASCII whitespace. If ``bare`` is set, words are also
    Unicode-lowercased and keep only letters, marks and digits. Null text produces no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    if bare:
        vocabulary = pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", ""
        )
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return (
        hashes[codes[is_word]],
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for position in range(ngram_size):
        hashes = (
            hashes * GOLDEN_RATIO_64 + word_hashes[position : position + num_ngrams]
        )
    return mix64(hashes)
