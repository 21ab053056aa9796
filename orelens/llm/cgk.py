"""Find passages within a small word-level edit distance of known items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word and advances only if a random bit for that word and step is set. Walks
that share random bits resynchronize soon after an edit, so a small edit distance maps to a small
Hamming distance. Sampling a few coordinates then gives a locality-sensitive hash (LSH), and
repeating with new random bits and coordinates improves recall (Zhang and Zhang, 2017).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from orelens.llm.tasks import sizes_to_offsets
from orelens.llm.words import GOLDEN_RATIO_64, BitmapFilter, hash_ngrams, mix64

# Items whose lengths differ by less than this factor share a window size.
_LENGTH_RATIO = 1.25
# Longer items are split into sections, since walks rarely stay aligned across many edits.
_MAX_WINDOW_WORDS = 128
_COORDINATES_PER_TABLE = 3
_TABLES_PER_WALK = 8
_RECALL_TRIALS = 500
_WALK_BATCH_WORDS = 1 << 20


class WalkHasher:
    """LSH for fixed-width windows, using random walks and per-table coordinate sampling."""

    def __init__(self, width: int, walks: range):
        self._width = width
        # A walk takes two steps per word on average. Later steps would often read only padding.
        n_steps = max(7 * width // 4, 1)
        sample_shape = _TABLES_PER_WALK, _COORDINATES_PER_TABLE
        multipliers, coordinates = [], []
        for walk in walks:
            rng = np.random.default_rng([width, walk])
            multipliers.append(rng.integers(1 << 64, size=n_steps, dtype=np.uint64) | 1)
            coordinates.append(rng.integers(n_steps, size=sample_shape))
        self._coins = np.array(multipliers).T[:, :, None]
        self._coordinates = np.array(coordinates)
        tables = np.arange(
            walks.start * _TABLES_PER_WALK, walks.stop * _TABLES_PER_WALK
        )
        self._salts = mix64(tables.astype(np.uint64) + GOLDEN_RATIO_64).reshape(
            len(walks), -1, 1
        )

    def embed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the windows at ``starts`` as a zero-padded (step, walk, window) array."""
        windows = words.take(starts[:, None] + np.arange(self._width + 1), mode="clip")
        # The random bit for 0 is never set, so a walk stops advancing once it reaches the padding.
        windows[:, -1] = 0
        n_steps, n_walks, _ = self._coins.shape
        positions = np.tile(np.arange(len(starts)) * (self._width + 1), (n_walks, 1))
        embeddings = np.empty((n_steps, n_walks, len(starts)), np.uint64)
        for step_output, multipliers in zip(embeddings, self._coins):
            windows.take(positions, out=step_output, mode="clip")
            positions += ((step_output * multipliers) >> 63).view(np.int64)
        return embeddings

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``starts`` with their hash keys, indexed by (table, window)."""
        walks = np.arange(len(self._salts))[:, None]
        batch_size = max(_WALK_BATCH_WORDS // (len(walks) * max(self._width, 32)), 1)
        for offset in range(0, len(starts), batch_size):
            batch = starts[offset : offset + batch_size]
            embeddings = self.embed(words, batch)
            keys = self._salts
            for sample in range(_COORDINATES_PER_TABLE):
                keys = (
                    keys + embeddings[self._coordinates[:, :, sample], walks]
                ) * GOLDEN_RATIO_64
            yield batch, keys.reshape(-1, len(batch))

    def all_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.hstack([keys for _, keys in self.keys(words, starts)])


class LengthBucket:
    """LSH tables for items of similar length."""

    def __init__(
        self, items: dict[int, np.ndarray], max_edit_ratio: float, recall: float
    ):
        sequences = list(items.values())
        lengths = np.array(list(map(len, sequences)))
        max_edits = np.array(
            [allowed_edits(len(item), max_edit_ratio) for item in sequences]
        )
        self.width = int(lengths.min())
        self.reach = int((lengths + max_edits).max())
        # Each edit changes at most two of an item's bigrams.
        self.surviving_pairs = int((lengths - 1 - 2 * max_edits).min())
        n_walks, self.recall = _calibrate_walks(
            sequences, max_edits, self.width, recall
        )
        self._hasher = WalkHasher(self.width, range(n_walks))
        keys = self._hasher.all_keys(
            np.concatenate(sequences), sizes_to_offsets(lengths)[:-1]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = np.array(list(items), np.int32)[order % len(items)]
        self._screen = BitmapFilter(self._keys)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item id, first start, last start) for each run of nearby colliding windows."""
        for batch, keys in self._hasher.keys(words, starts):
            tables, windows = np.nonzero(self._screen.passes(keys))
            probe_keys = keys[tables, windows]
            left = self._keys.searchsorted(probe_keys)
            counts = self._keys.searchsorted(probe_keys, "right") - left
            entries = np.arange(counts.sum()) + np.repeat(
                left - sizes_to_offsets(counts)[:-1], counts
            )
            item_ids = self._owners[entries].astype(np.int64)
            hits = np.sort(item_ids << 32 | batch[windows].repeat(counts))
            run_starts = np.flatnonzero(
                np.diff(hits, prepend=-self.reach - 1) > self.reach
            )
            for run_start, run_end in pairwise([*run_starts.tolist(), len(hits)]):
                item_id, start = divmod(int(hits[run_start]), 1 << 32)
                yield item_id, start, start + int(hits[run_end - 1] - hits[run_start])


class PassageIndex:
    """Index for fuzzy matching of items, given as arrays of word hashes, against texts.

    Long items are indexed in sections. If an item matches within the maximum edit ratio, at least
    one of its sections does too, and the full item is then verified around that section.
    """

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_ratio: float, recall: float
    ):
        self._items = items
        self._edit_share = max_edit_ratio
        self._pairs = BitmapFilter(
            np.concatenate([hash_ngrams(item, 2) for item in items])
        )
        self._sections = [
            (item_id, section)
            for item_id, item in enumerate(items)
            if len(item)
            for section in np.array_split(item, -(-len(item) // _MAX_WINDOW_WORDS))
        ]
        buckets = defaultdict(dict)
        for section_id, (_, section) in enumerate(self._sections):
            buckets[int(np.log(len(section)) / np.log(_LENGTH_RATIO))][
                section_id
            ] = section
        self.classes = [
            LengthBucket(bucket, max_edit_ratio, recall) for bucket in buckets.values()
        ]

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the edit distance of each (text, item) pair found within the edit threshold."""
        texts = np.split(words, offsets[1:-1])
        section_matches = defaultdict(list)
        for section_id, start, end in self._candidates(words):
            item_id, section = self._sections[section_id]
            for text_id in range(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            ):
                span = max(start - offsets[text_id], 0), end - offsets[text_id]
                if (
                    distance := self._distance(section, texts[text_id][slice(*span)])
                ) is not None:
                    section_matches[text_id, item_id].append((distance, *span))
        matches = {}
        for (text_id, item_id), hits in section_matches.items():
            distances, starts, ends = zip(*hits)
            distance = min(distances)
            margin = 2 * len(self._items[item_id])
            if len(self._items[item_id]) > _MAX_WINDOW_WORDS:
                context = texts[text_id][
                    max(min(starts) - margin, 0) : max(ends) + margin
                ]
                distance = self._distance(self._items[item_id], context)
            if distance is not None:
                matches[text_id, item_id] = distance
        return matches

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (section id, start, end) for word spans where a window collides with the section.

        A window starts at every word. Windows with too few indexed bigrams cannot match and are
        pruned before embedding.
        """
        prefix_sums = sizes_to_offsets(
            self._pairs.passes(hash_ngrams(words, 2))
        ).astype(np.int32)
        prefix_sums = np.pad(prefix_sums, (0, 2 * _MAX_WINDOW_WORDS), mode="edge")
        for bucket in self.classes:
            bigram_hits = (
                prefix_sums[bucket.reach - 1 :][: len(words)]
                - prefix_sums[: len(words)]
            )
            starts = np.flatnonzero(bigram_hits >= bucket.surviving_pairs)
            # A window also collides when it starts slightly before or after the passage.
            margin = bucket.width // 2
            for section_id, first, last in bucket.collisions(words, starts):
                yield section_id, max(first - margin, 0), min(
                    last + bucket.reach + margin, len(words)
                )

    def _distance(self, query: np.ndarray, passage: np.ndarray) -> int | None:
        """Return the exact edit distance, or None above the threshold. Prefilters by word overlap."""
        pattern, text = query.tolist(), passage.tolist()
        max_edits = allowed_edits(len(pattern), self._edit_share)
        if sum(map(set(pattern).__contains__, text)) < len(pattern) - max_edits:
            return None
        distance = passage_distance(pattern, text)
        return distance if distance <= max_edits else None


def allowed_edits(length: int, max_edit_ratio: float) -> int:
    return int(round(length * max_edit_ratio, 6))


def passage_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any span of ``text`` (Myers, 1999)."""
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _calibrate_walks(
    items: list[np.ndarray], max_edits: np.ndarray, width: int, recall: float
) -> tuple[int, float]:
    """Add walks until the target ``recall`` is reached on maximally edited copies of the items."""
    rng = np.random.default_rng(width)
    sample = rng.integers(len(items), size=_RECALL_TRIALS)
    originals = np.concatenate([items[i][:width] for i in sample])
    copies = np.concatenate(
        [_apply_random_edits(items[i], max_edits[i], rng)[:width] for i in sample]
    )
    missed = np.arange(_RECALL_TRIALS) * width
    n_walks = 0
    while not n_walks or len(missed) > (1 - recall) * _RECALL_TRIALS:
        hasher = WalkHasher(width, range(n_walks, n_walks + 1))
        collides = hasher.all_keys(originals, missed) == hasher.all_keys(copies, missed)
        missed = missed[~collides.any(axis=0)]
        n_walks += 1
    return n_walks, 1 - len(missed) / _RECALL_TRIALS


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad with random words."""
    words = item.tolist()
    random_words = rng.integers(1 << 64, size=2 * n_edits, dtype=np.uint64).tolist()
    for _ in range(n_edits):
        position = rng.integers(len(words))
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        words[position : position + n_removed] = [random_words.pop()] * n_added
    return np.array(words + random_words, np.uint64)
