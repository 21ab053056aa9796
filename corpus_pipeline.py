"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to Parquet, so losing an
executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.llm import decontamination, jaccard, language, pii
from orelens.llm.packing import pack_pieces
from orelens.llm.pii_examples import generate_synthetic_examples
from orelens.llm.queries import SEQUENCE_TOKENS, WORD_VOCABULARY, read_table
from orelens.llm.tokens import tokenize_into_pieces, vocabulary_file
from orelens.scratch import materialize_to_parquet, temporary_tables


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier, then drop documents with no letters or an ambiguous language."""
    return language.drop_unclear_language(docs, language.fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = pii.redact(docs, pii.fit_span_model(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    pieces = tokenize_into_pieces(
        docs, vocabulary_file(WORD_VOCABULARY), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_clear_language),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_quotations),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize_to_parquet(packing_stage(spark, docs, sf_dir))
