"""Detect and remove documents that contain exact or near-exact copies of benchmark items.

Matching ignores case and punctuation. A document matches an item if it contains a passage whose
word-level edit distance is at most ``edit_share`` times the item's length. Candidates are generated
by hashing CGK embeddings (see ``cgk``) and verified by exact edit distance, so there are no false
positives. Verbatim copies are always found. Hashing is repeated until trials on copies with the
maximum allowed number of edits reach the target ``recall``.

Documents are never shuffled. The benchmark is broadcast in bounded-size blocks, one scan per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.llm.cgk import PassageIndex
from orelens.llm.tasks import Batches, select_id_and_text, map_batches, text_slices
from orelens.llm.words import hash_words
from orelens.scratch import materialize_to_parquet

CONTAMINATION_SCHEMA = "doc_id long, item_id long, item_words int, edit_distance int"

_MAX_EDIT_RATIO = 0.3
# Approximate memory overhead of an item's index keys, expressed in characters of text.
_CHARACTERS_PER_ITEM = 200


@dataclass(frozen=True)
class MatchConfig:
    """Edit tolerance, target recall and benchmark block size for contamination matching."""

    edit_share: float = 0.2
    recall: float = 0.98
    block_characters: int = 8_000_000

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= _MAX_EDIT_RATIO and 0 < self.recall < 1):
            raise ValueError(
                f"edit_share must be in 0..{_MAX_EDIT_RATIO} and recall below 1"
            )


@dataclass(frozen=True)
class _BenchmarkBlock:
    item_ids: list[int | None]
    item_words: list[int]
    index: PassageIndex

    def quotations(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        return self.index.search(*hash_words(texts, bare=True))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``item_words`` and the minimum ``edit_distance`` per match.

    Clean documents are omitted. Texts and items that are null or contain no words never match,
    while a single-word item matches wherever that word occurs. Null ids are preserved. Duplicate
    documents are each reported, but benchmark items are deduplicated. Other columns are ignored.
    The result is empty if either input is empty.
    """
    texts = select_id_and_text(documents)
    block_results = []
    for block, is_last in _blocks(benchmark, config):
        matches = map_batches(
            texts, partial(_report_matches, block), CONTAMINATION_SCHEMA
        )
        block_results.append(matches if is_last else materialize_to_parquet(matches))
    return reduce(DataFrame.union, block_results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose ``text`` matches a benchmark item, keeping all columns. Ids are not used."""
    for block, is_last in _blocks(benchmark, config):
        clean_df = map_batches(
            documents, partial(_filter_clean_batches, block), documents.schema
        )
        documents = clean_df if is_last else materialize_to_parquet(clean_df)
    return documents


def _report_matches(shared: Broadcast, batches: Batches) -> Iterator[list]:
    block = shared.value
    for batch in text_slices(batches):
        matches = block.quotations(batch["text"])
        yield [
            [batch["doc_id"][doc_idx].as_py() for doc_idx, _ in matches],
            [block.item_ids[item_idx] for _, item_idx in matches],
            [block.item_words[item_idx] for _, item_idx in matches],
            list(matches.values()),
        ]


def _filter_clean_batches(shared: Broadcast, batches: Batches) -> Iterator[list]:
    for batch in text_slices(batches):
        is_clean = np.ones(batch.num_rows, bool)
        is_clean[[doc_idx for doc_idx, _ in shared.value.quotations(batch["text"])]] = (
            False
        )
        yield batch.filter(is_clean).columns


def _blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield ``(broadcast block, is_last)``. All but the last are destroyed as iteration resumes."""

    def broadcast_block(rows: list[tuple]) -> Broadcast:
        texts = pa.array([text for _, text in rows] or [""], pa.string())
        words, offsets = hash_words(texts, bare=True)
        index = PassageIndex(
            np.split(words, offsets[1:-1]), config.edit_share, config.recall
        )
        block = _BenchmarkBlock(
            [item_id for item_id, _ in rows], np.diff(offsets).tolist(), index
        )
        return benchmark.sparkSession.sparkContext.broadcast(block)

    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    items = items.dropna(subset="text").distinct()
    (total_chars,) = items.agg(F.sum(F.length("text") + _CHARACTERS_PER_ITEM)).first()
    num_blocks = (total_chars or 0) // config.block_characters + 1
    for i in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == i
        )
        block = broadcast_block(
            sorted(block_items.collect(), key=lambda item: item["text"])
        )
        yield block, i == num_blocks - 1
        if i < num_blocks - 1:
            block.destroy()
