"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    pii,
    search,
    token_shards,
    warc,
)
from orelens.llm.packing import pack_pieces
from orelens.llm.pii_candidates import BASE_KINDS
from orelens.llm.pii_examples import generate_synthetic_examples
from orelens.llm.tokens import tokenize_into_pieces, vocabulary_file
from orelens.scratch import scratch_folder

SEQUENCE_TOKENS = 2048
WORD_VOCABULARY = "word_bpe_49k.json"
# A vocabulary that preserves case and whitespace, and its end-of-text token id.
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = 50256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` of training for evaluation.

    Documents with a null id belong to neither the training set nor the held-out set.
    """
    documents = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(documents.filter(~is_held_out))
    texts = documents.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    return language.identify_language(texts, model).drop("text")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base span counts by kind, base span digest and full span list."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    model = pii.fit_span_model(generate_synthetic_examples(spark))
    return pii.find_personal_data(read_table(spark, folder, "documents"), model).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(F.filter("spans", lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in its packed sequence and its token id checksum."""
    documents = read_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(
        documents, vocabulary_file(WORD_VOCABULARY), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    documents = read_table(spark, folder, "documents")
    return jaccard.jaccard_components(documents, shingle_words=3, threshold=0.9)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matches by inner product for each embedding with an id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", search.quantize(F.col("embedding"), scale=256).alias("weights")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_quotations(spark: SparkSession, folder: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and word edit distance."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC, recomputing each response's payload size and digest."""
    output = output or scratch_folder(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), output)
    payload = F.col("payload")
    return warc.read_warc(spark, output).select(
        "page_id",
        F.coalesce(F.length(payload), "payload_bytes").alias("payload_bytes"),
        F.coalesce(warc.payload_digest(payload), "payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        "refers_to",
    )


def written_sequences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read them back and summarize each sequence."""
    output = output or scratch_folder(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    vocabulary = vocabulary_file(BYTE_VOCABULARY)
    token_shards.write_token_shards(
        documents, output, vocabulary, END_OF_TEXT, SEQUENCE_TOKENS
    )
    sequences = token_shards.read_token_shards(spark, output)
    summary_columns = {
        "n_tokens": F.element_at("cu_seqlens", -1),
        "ids_crc32": F.crc32("ids"),
    }
    return sequences.withColumns(summary_columns).drop("ids")
