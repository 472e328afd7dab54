"""Tests for language identification on mixtures of known proportions and on held-out documents."""

import random

import pytest

from fleetgauge.llm.language import MAX_LANGUAGES, fit_languages, identify_languages
from fleetgauge.llm.queries import document_languages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_words,
)
from tests.support import get_sample_dir


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (n, " ".join(generate_words(rng, 300, lang)), lang, None, None)
        for n in range(20)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (None, None, "fr", None, None),
        (1, "12 34", "es", None, None),
        (2, "unlabelled", None, None, None),
    ]
    return fit_languages(spark.createDataFrame(rows + invalid_rows, DOCUMENT_SCHEMA))


def predict_languages(corpus, model, texts):
    return (
        identify_languages(corpus(make_documents(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_fits_only_languages_with_alphabetic_text(model):
    assert model.languages == ["de", "en", "ru"]


def test_detects_languages_and_their_proportions(corpus, model):
    rng = random.Random(12)
    mixtures = [{"de": 8}, {"en": 30_000}, {"ru": 300, "en": 100}]
    mixtures += [{"en": 500, "de": 250, "ru": 100}, {"en": 9000, "ru": 40}]
    docs = [
        {
            lang: " ".join(generate_words(rng, size, lang))
            for lang, size in mixture.items()
        }
        for mixture in mixtures
    ]
    for row, doc in zip(
        predict_languages(corpus, model, [list(doc.values()) for doc in docs]),
        docs,
        strict=True,
    ):
        expected_shares = [
            (lang, pytest.approx(len(text) / len(row.text), abs=0.02))
            for lang, text in doc.items()
        ]
        assert [tuple(language) for language in row.languages] == expected_shares
        assert (row.lang_pred, row.score) == expected_shares[0]


def test_predictions_are_independent_and_undetermined_without_letters(corpus, model):
    rows = predict_languages(corpus, model, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    assert [(row.lang_pred, row.score) for row in rows] == [
        (row.lang_pred, row.score) for row in rows[::-1]
    ]
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages
            assert 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_handles_empty_input(corpus, model):
    assert predict_languages(corpus, model, []) == []
    assert [
        row.lang_pred
        for row in predict_languages(corpus, fit_languages(corpus([])), ["text"])
    ] == ["und"]


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_languages(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'text' AS text")
        )


def test_query_is_accurate_on_held_out_documents(spark):
    labels_df = spark.read.parquet(
        f"{get_sample_dir('sf0.01')}/documents.parquet"
    ).select("doc_id", "lang")
    held_out = (
        document_languages(spark, get_sample_dir("sf0.01"))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
