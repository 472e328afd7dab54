"""Tests for word statistics against brute-force counts, and for the quality model on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm.quality import Thresholds, fit_quality, score_quality
from fleetgauge.llm.queries import quality_verdicts
from fleetgauge.llm.training import Calibration, labelled_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force_without_labels(corpus, table):
    rng = random.Random(3)
    fragments = ["a", "b", "#<é>", " ", " ", " ", "\n", "\r\n", "a b a b a b a b "]
    boundary_texts = [
        [*"abcdefghi", *generate_words(rng, size), *"abcdefghi"] for size in (41, 42)
    ]
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *("".join(rng.choices(fragments, k=size)) for size in range(200)),
        ]
    )
    rows += [rows[-1], (None,) * 5]
    scored_rows = score_quality(
        corpus(rows), fit_quality(corpus(rows), table([], LABEL_SCHEMA))
    ).collect()
    assert Counter(tuple(row[:5]) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == counts_by_brute_force(
            row.text
        )
        assert (row.quality, row.kept) == (0.5, not row.base_failed)


def test_model_rejects_held_out_low_quality_texts_that_pass_rules(corpus, table):
    rng = random.Random(4)
    formatters = [
        " ".join,
        " ".join,
        " | ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    docs_df = corpus(
        make_documents(
            [
                formatters[n % 4](generate_words(rng, rng.randint(25, 200)))
                for n in range(600)
            ]
        )
    )
    labels_df = table(
        [(n, int(n % 4 < 2)) for n in range(400)] + [(None, 1), (0, None)], LABEL_SCHEMA
    )
    model = fit_quality(docs_df, labels_df, max_examples=300, iterations=15)
    held_out_rows = score_quality(docs_df.filter("doc_id >= 400"), model).collect()
    assert all(
        row.kept == (row.doc_id % 4 < 2) and not row.base_failed
        for row in held_out_rows
    )
    assert np.mean([row.quality for row in held_out_rows]) == pytest.approx(
        0.5, abs=0.05
    )
    assert (
        score_quality(docs_df, model, Thresholds(min_quality=1.0))
        .filter("kept")
        .isEmpty()
    )
    assert score_quality(corpus([]), model).collect() == []


def test_labelled_examples_are_capped_and_deduplicated(corpus, table):
    docs_df = corpus(
        make_documents(
            [None, "same text", "same text", "same text", *map(str, range(4, 100))]
        )
    )
    labels_df = table(
        [
            (0, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 0),
            (4, 1),
            (5, 7),
            (6, None),
            (None, 0),
            (500, 0),
        ],
        LABEL_SCHEMA,
    )
    assert collect_sorted_rows(
        labelled_examples(docs_df, labels_df, "quality", 100)
    ) == [(1, "same text", 1), (4, "4", 1)]
    assert (
        labelled_examples(
            docs_df, table([(n, 1) for n in range(4, 900)], LABEL_SCHEMA), "quality", 10
        ).count()
        == 10
    )


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    fitted = Calibration.fit(
        scores, rng.random(len(scores)) < Calibration(3.0, -1.0)(scores)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((3.0, -1.0), abs=0.1)


def test_query_predictions_match_labels(spark, sample_tables):
    predictions_df = (
        quality_verdicts(spark, sample_tables).filter("NOT base_failed").drop("quality")
    )
    labelled_rows = predictions_df.join(
        spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.95
