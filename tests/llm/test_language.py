"""Test language identification on held-out documents and edge cases."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from orelens.llm import language
from orelens.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text, table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    return [*rows, *[rows[0]] * 100, (None, "en"), ("", "de"), ("words", None)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return language.fit_language_model(table(spark, labelled, LABELLED_SCHEMA))


def test_predicts_language_of_held_out_documents(spark, medium_corpus):
    ground_truth = pd.read_parquet(f"{medium_corpus}/documents.parquet")
    result = (
        document_languages(spark, medium_corpus)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    assert len(result) == len(ground_truth)
    assert 0.15 < result.held_out.mean() < 0.25
    assert result.score.between(0, 1).all()
    held_out = result[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
    assert result.ambiguous.mean() <= 0.02


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 20, 100])
def test_any_two_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = language.build_codewords(languages)
    assert all(
        2 * (a != b).sum() >= codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decode_corrects_single_bit_errors(model):
    for lang_index, codeword in enumerate(model.code):
        for error_mask in np.eye(len(codeword)):
            assert (
                model.decode(3 * codeword * (1 - 2 * error_mask)).argmax() == lang_index
            )


def test_margins_between_two_codewords_are_ambiguous(model):
    top_score, second_score = np.sort(
        model.decode(2 * (model.code[0] + model.code[1]))
    )[::-1][:2]
    assert top_score - second_score < 0.2
    assert model.predict("東京", min_lead=0.9)[3]
    assert not model.predict(generate_text(random.Random(1), 30, "fr"), min_lead=0.9)[3]


def test_prediction_uses_end_of_long_text(model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 2_000, 'en')} {generate_text(rng, 200_000, 'es')}"
    assert model.predict(text, 0.2)[0] == "es"


def test_handles_edge_case_rows(spark, model):
    german = generate_text(random.Random(3), 20, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ?"),
        (None, german),
        (5, german),
        (5, german),
    ]
    docs_df = create_documents_df(spark, rows, "score", "a.b")
    result = language.identify_language(docs_df, model).collect()
    assert [row.lang_pred for row in result] == ["und"] * 3 + ["de"] * 3
    assert [row.score for row in result[:3]] == [0, 0, 0]
    assert (
        language.drop_unclear_language(docs_df, model).collect()
        == docs_df.collect()[3:]
    )
    assert language.identify_language(docs_df.limit(0), model).isEmpty()


def test_model_is_independent_of_partitioning_and_row_order(spark, labelled, model):
    refitted_model = language.fit_language_model(
        table(spark, labelled[::-1], LABELLED_SCHEMA, partitions=1)
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_small_training_sample_covers_every_language(spark, labelled):
    sampled_model = language.fit_language_model(
        table(spark, labelled, LABELLED_SCHEMA), sample_size=80
    )
    rng = random.Random(4)
    assert all(
        sampled_model.predict(generate_text(rng, 30, lang), 0.2)[0] == lang
        for lang in SYLLABLES
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("only one", "xx")], "xx")]
)
def test_fewer_than_two_languages_need_no_classifier(spark, rows, expected):
    fitted_model = language.fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert fitted_model.predict("some words", 0.2)[0] == expected
