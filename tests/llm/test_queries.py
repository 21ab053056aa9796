"""Test the corpus queries against their DuckDB reference SQL, directly and through the CLI."""

import random

import pytest

from orelens.llm import queries
from orelens.llm.cli import main
from tests.compare import run_duckdb_query, assert_same_rows, load_reference_sql
from tests.llm.corpus import apply_random_edits, generate_text, table

QUERIES_WITH_SQL = [
    queries.near_copy_groups,
    queries.nearest_embeddings,
    queries.archived_pages,
]


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    """Synthetic tables with nulls, blanks, duplicates, a near-duplicate chain and tied scores."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        " \t",
        "One two",
        "one  two",
        "É",
        "é",
        "é",
        generate_text(rng, 200),
    ]
    for _ in range(8):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    vectors = [[rng.choice([-0.3, 0.0, 0.7]) for _ in range(3)] for _ in range(160)]
    vectors[49:53] = (
        None,
        [float("nan"), 0.0, 1.0],
        [None, 1.0, 1.0],
        [float("inf"), 1.0, 1.0],
    )
    tables = {
        "documents": (texts, "doc_id long, text string"),
        "pages": (texts, "page_id long, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
    }
    for name, (values, schema) in tables.items():
        df = table(spark, list(enumerate(values)), schema)
        df.selectExpr("*", "string(NULL) AS url").write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["small_corpus", "awkward_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_same_rows(
        query(spark, corpus_dir),
        run_duckdb_query(corpus_dir, load_reference_sql(query)),
    )


def test_cli_writes_archives_and_results_to_given_paths(spark, small_corpus, tmp_path):
    archive_dir = tmp_path / "archives"
    results_path = str(tmp_path / "rows")
    main(
        [
            "archived-pages",
            small_corpus,
            "--output",
            str(archive_dir),
            "--save",
            results_path,
        ],
        spark,
    )
    assert list(archive_dir.glob("*.warc.zst"))
    expected = run_duckdb_query(
        small_corpus, load_reference_sql(queries.archived_pages)
    )
    assert_same_rows(spark.read.parquet(results_path), expected)
