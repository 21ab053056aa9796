"""End-to-end pipeline tests on a corpus with injected test cases. All text and PII is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from orelens.scratch import materialize_to_parquet
from tests.llm.corpus import SYLLABLES, apply_random_edits, generate_text, table
from tests.llm.test_packing import reference_token_chunks

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, benchmark_items):
    document_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    table(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path, word_vocabulary):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 30)
    base_text = generate_text(rng, 50)
    clean = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    clean += [
        (None, generate_text(rng, 40), None),
        (70, generate_text(rng, 20_000), "en"),
    ]
    low_quality = [(100, None, "en"), (101, "", None), (102, "12 34 !!", "de")]
    duplicates = [
        clean[0],
        (110, clean[1][1], "de"),
        (111, apply_random_edits(rng, clean[2][1], 2), "fr"),
    ]
    contaminated = [
        (
            120,
            f"{generate_text(rng, 99)} {apply_random_edits(rng, benchmark_text, 2)} {generate_text(rng, 99)}",
            "en",
        )
    ]
    with_pii = [(130, f"{base_text} jo@example.org", "en")]
    redacted = [(130, f"{base_text} [EMAIL]", "en")]
    rows = clean + low_quality + duplicates + contaminated + with_pii
    folder = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    expected_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        redacted,
    ]

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra_columns = (
        "1.5 AS score",
        "map(1, now()) AS key",
        "array(struct(1)) AS spans",
        "now() AS `a.b`",
    )
    docs = docs.selectExpr("*", *extra_columns)
    expected_dtypes = docs.dtypes
    for (name, stage), remaining in zip(
        cleaning_stages, expected_by_stage, strict=True
    ):
        docs = materialize_to_parquet(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        assert Counter(row[:3] for row in docs.collect()) == Counter(
            clean + remaining
        ), name
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    texts = [row[:2] for row in clean + redacted]
    chunks = pack(spark, docs, folder).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert Counter(chunks.collect()) == Counter(
        reference_token_chunks(texts, word_vocabulary, 2048)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.isEmpty()
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(result.columns)
