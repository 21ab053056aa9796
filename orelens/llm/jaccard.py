"""Exact Jaccard self-join and clustering of documents on word shingles.

1. Deduplicate identical shingle sets.
2. Generate candidates from sets that share a PartEnum signature. A signature's hub is the set with
   the lowest fraction of rare shingles. All signatures with the same hub form one neighbourhood,
   so sets that share hundreds of signatures are still compared only a few times.
3. Verify each neighbourhood exactly, in bounded-size blocks.
4. Compute connected components from the resulting links, and optionally count the links.

No link is missed at any scale. Shingles are compared by 64-bit hashes, and sets by 120-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelens.functions.numbers import named
from orelens.llm import partenum
from orelens.llm.bloom import BlockedBloomFilter
from orelens.llm.components import find_component_roots
from orelens.llm.link_counts import link_counts
from orelens.llm.neighbourhoods import find_connecting_edges
from orelens.llm.shingles import shared_features, shingle_sets
from orelens.llm.tasks import (
    Batches,
    Materializer,
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    text_slices,
)
from orelens.llm.words import BitmapFilter
from orelens.operators.skew import join_lookup
from orelens.scratch import materialize_to_parquet, temporary_tables

# The most frequent shingles count as boilerplate. They affect signature ranking, never the links.
_RANKING_BUCKETS = 5_000
_COMMON_SHINGLES_PER_BUCKET = 50
_SET_ID_BYTES = 15
_MAX_CACHED_SETS = 1 << 18


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    words yields one shingle. Two documents are linked when their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest id in the connected component.

    Null, empty and blank texts have no links. Duplicate rows are preserved, and rows that share
    only an id are treated as different documents. Rows with a null id link normally, but
    ``component_id`` is null only if the component has no other id. Other columns are ignored.
    Empty input gives empty output.
    """
    clustered = _cluster_documents(documents, shingle_words, threshold, block_sets)
    return clustered.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> DataFrame:
    """Return the output of ``jaccard_components`` plus ``n_links``, the count of other linked rows.

    Copies and duplicate rows link to each other, and a text without words has 0 links. Counting is
    more expensive than clustering, because less similar near-duplicates must be compared even when
    they are known to share a component. Exact and close duplicates are counted by group size alone.
    """
    clustered = _cluster_documents(
        documents, shingle_words, threshold, block_sets, count_links=True
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
) -> DataFrame:
    """Keep the row with the smallest id in each Jaccard component, preserving all columns.

    Ties on id are broken by text hash. Duplicate rows are reduced to one.
    """

    def join_key(doc_id: Column, text_hash: Column) -> Column:
        return F.concat_ws(" ", doc_id.cast("long"), text_hash).alias("key")

    clustered = _cluster_documents(documents, shingle_words, threshold, block_sets)
    keys_to_keep = clustered.select(
        join_key(F.col("first.doc_id"), F.col("first.text_hash"))
    ).distinct()
    row_struct = F.struct(*map(named, documents.columns)).alias("row")
    keyed_rows = documents.select(join_key(F.col("doc_id"), _text_hash()), row_struct)
    return (
        _deduplicate_by_key(keyed_rows, "key").join(keys_to_keep, "key").select("row.*")
    )


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    block_sets: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's id, shingle count and component representative (``first``)."""
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < similarity <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts = select_id_and_text(documents)
    with temporary_tables(documents.sparkSession) as store:
        text_profiles = store(_profile_texts(texts, shingle_words))
        doc_profiles = text_profiles.filter("n_shingles IS NOT NULL").withColumn(
            "own", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        )
        sets = store(
            doc_profiles.filter("n_shingles > 0")
            .groupBy("set_id", "n_shingles")
            .agg(F.min("own").alias("first"))
        )
        members = _build_neighbourhoods(
            texts, shingle_words, similarity, _common_shingles(text_profiles), store
        )
        members = store(members.join(sets.select("set_id", "n_shingles"), "set_id"))
        shingles = _compute_member_shingles(members, sets, texts, shingle_words, store)
        edges = find_connecting_edges(members, shingles, similarity, block_sets, store)
        roots = find_component_roots(edges, store).withColumnRenamed("node", "set_id")

        set_roots = sets.join(roots, "set_id", "left")
        set_roots = store(
            set_roots.select(
                "set_id", F.coalesce("root", "set_id").alias("root"), "first"
            )
        )
        representatives = set_roots.groupBy("root").agg(F.min("first").alias("first"))
        set_lookup = join_lookup(
            set_roots.drop("first"), representatives, ["root"]
        ).drop("root")
        columns = ["doc_id", "n_shingles", F.coalesce("first", "own").alias("first")]
        if count_links:
            copies = doc_profiles.groupBy("set_id").agg(F.count("*").alias("copies"))
            counts = link_counts(
                copies, members, shingles, similarity, block_sets, store
            )
            set_lookup = set_lookup.join(counts, "set_id")
            columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
        return materialize_to_parquet(
            join_lookup(doc_profiles, set_lookup, ["set_id"], "left").select(*columns)
        )


def _profile_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Emit a profile row per document and a row of repeated shingles per slice, in one pass."""

    def profile_batches(batches: Batches) -> Iterator[list]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            ids = list(map(_set_id, sets))
            yield [
                batch["doc_id"],
                batch["text_hash"],
                map(len, sets),
                ids,
                [None] * len(ids),
            ]
            repeated = shared_features(list(dict(zip(ids, sets)).values()))
            yield [[None], [None], [None], [None], [repeated.view(np.int64)]]

    schema = "doc_id long, text_hash long, n_shingles long, set_id binary, repeated array<long>"
    return map_batches(
        texts.select("doc_id", _text_hash(), "text"), profile_batches, schema
    )


def _common_shingles(text_profiles: DataFrame) -> BitmapFilter:
    """Build a filter of the most frequent shingles per hash bucket, avoiding a single-task sort."""
    counts = (
        text_profiles.select(F.explode("repeated").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    bucket_window = Window.partitionBy(F.pmod("shingle", F.lit(_RANKING_BUCKETS)))
    rank = F.row_number().over(bucket_window.orderBy(F.desc("count"), "shingle"))
    top_shingles = counts.withColumn("place", rank).filter(
        F.col("place") <= _COMMON_SHINGLES_PER_BUCKET
    )
    (shingles,) = top_shingles.agg(F.collect_list("shingle")).first()
    return BitmapFilter(np.array(shingles, np.int64).view(np.uint64))


def _build_neighbourhoods(
    texts: DataFrame,
    shingle_words: int,
    similarity: Fraction,
    common_filter: BitmapFilter,
    store: Materializer,
) -> DataFrame:
    """Return ``hub`` and ``set_id`` for each set that has a signature whose hub is another set."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(common_filter)

    def generate_signatures(batches: Batches) -> Iterator[list]:
        for sets in _deduplicate_sets(batches, shingle_words):
            ranks, signatures = [], []
            for set_id, shingles in sets.items():
                is_rare = ~broadcast_filter.value.passes(shingles)
                # Prefix the id with the fraction of rare shingles so that typical sets sort first.
                ranks.append(
                    bytes([255 * np.count_nonzero(is_rare) // len(shingles)]) + set_id
                )
                signatures.append(
                    partenum.compute_signatures(shingles, is_rare, similarity)
                )
            offsets = sizes_to_offsets(list(map(len, signatures))).astype(np.int32)
            yield [ranks, pa.ListArray.from_arrays(offsets, np.concatenate(signatures))]

    signatures_df = map_batches(
        texts.select("text"), generate_signatures, "rank binary, signatures array<long>"
    )
    entries = signatures_df.select("rank", F.explode("signatures").alias("signature"))

    # A signature with a rare shingle has few sets, so a window finds its hub in a single shuffle.
    # Common signatures are salted to avoid skew, and an aggregation finds their hubs afterwards.
    is_common = F.col("signature") >= partenum.FIRST_COMMON_SIGNATURE
    bucket = F.when(is_common, F.xxhash64("signature", "rank")).otherwise(
        F.col("signature")
    )
    candidates = store(
        entries.withColumn("hub", F.min("rank").over(Window.partitionBy(bucket)))
        .filter(is_common | (F.col("hub") != F.col("rank")))
        .select(F.when(is_common, F.col("signature")).alias("signature"), "hub", "rank")
        .distinct()
    )
    common_entries = candidates.filter("signature IS NOT NULL").drop("hub")
    hubs = common_entries.groupBy("signature").agg(F.min("rank").alias("hub"))
    return (
        candidates.filter("signature IS NULL")
        .unionByName(
            join_lookup(common_entries, hubs, ["signature"]).filter("hub != rank")
        )
        .selectExpr("substring(hub, 2) AS hub", "substring(rank, 2) AS set_id")
        .distinct()
    )


def _compute_member_shingles(
    members: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    store: Materializer,
) -> DataFrame:
    """Recompute shingles for sets in neighbourhoods. A Bloom filter skips most other texts."""
    member_ids = members.select(
        F.explode(F.array("hub", "set_id")).alias("set_id")
    ).distinct()
    required_sets = store(
        sets.join(member_ids, "set_id").select("set_id", "first.text_hash")
    )
    flagged_texts = BlockedBloomFilter(required_sets.select("text_hash")).mark(
        texts, _text_hash(), "passes"
    )

    def compute_shingles(batches: Batches) -> Iterator[list]:
        for sets_by_id in _deduplicate_sets(batches, shingle_words):
            yield [
                list(sets_by_id),
                [shingles.tobytes() for shingles in sets_by_id.values()],
            ]

    candidates = flagged_texts.filter("passes").select("text")
    shingles_df = map_batches(
        candidates, compute_shingles, "set_id binary, shingles binary"
    )
    return _deduplicate_by_key(shingles_df, "set_id").join(
        required_sets, "set_id", "semi"
    )


def _deduplicate_sets(
    batches: Batches, shingle_words: int
) -> Iterator[dict[bytes, np.ndarray]]:
    """Yield each slice's non-empty shingle sets by id, skipping those the task saw recently."""
    seen: set[bytes] = set()
    for batch in text_slices(batches):
        if len(seen) > _MAX_CACHED_SETS:
            seen.clear()
        sets_by_id = {
            _set_id(s): s for s in shingle_sets(batch["text"], shingle_words) if len(s)
        }
        if unseen := {
            set_id: s for set_id, s in sets_by_id.items() if set_id not in seen
        }:
            seen.update(unseen)
            yield unseen


def _set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)[:_SET_ID_BYTES]


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark applies the limit both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")
