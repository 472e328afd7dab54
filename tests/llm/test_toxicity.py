"""Tests for the block-max index against dense dot products, and for toxicity scores on held-out texts."""

import random

import numpy as np
import pytest

from fleetgauge.llm.arrays import sizes_to_offsets
from fleetgauge.llm.block_max import BlockMaxIndex, SparseRows
from fleetgauge.llm.queries import toxicity_scores
from fleetgauge.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    split_words,
)
from tests.support import get_sample_dir

LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(dense):
    return SparseRows(
        sizes_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


@pytest.mark.parametrize(("k", "block_rows"), [(1, 4), (10, 16), (400, 64)])
def test_index_search_matches_dense_dot_products(k, block_rows):
    rng = np.random.default_rng(k)
    rows, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) * 1.0
        for n in (300, 80)
    )
    indices, scores = BlockMaxIndex(to_sparse_rows(rows), 30, block_rows).search(
        to_sparse_rows(queries), k
    )
    for dot_products, hits, hit_scores in zip(
        queries @ rows.T, indices, scores, strict=True
    ):
        expected_hits = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row]
        ]
        assert (hits[hits >= 0].tolist(), hit_scores[hits >= 0].tolist()) == (
            expected_hits,
            dot_products[expected_hits].tolist(),
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.arange(1.0, 101.0)[:, None]), 1, block_rows=10
    )
    scored_blocks = []
    original_score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[2]) or original_score_blocks(*args),
    )
    index.search(to_sparse_rows(np.ones((1, 1))), 15)
    assert scored_blocks == [9, 8]


def test_classifies_held_out_texts_with_exact_knn_evidence(corpus, table):
    rng = random.Random(10)
    texts = [
        generate_words(rng, 80) + rng.choices(INSULTS, k=3 * (n % 5 == 0))
        for n in range(500)
    ]
    rows = make_documents(
        [*texts, generate_words(rng, 20_000) + INSULTS * 20, *EDGE_CASE_TEXTS]
    )
    rows += [rows[495], (None,) * 5]
    labels_df = table(
        [(n, int(n % 5 == 0)) for n in range(300)] * 2 + [(None, 1), (301, None)],
        LABEL_SCHEMA,
    )
    scored_rows = score_toxicity(
        corpus(rows), fit_toxicity(corpus(rows), labels_df)
    ).collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.predicted} == set(range(0, 501, 5))
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in scored_rows
    )

    term_counts = np.array(
        [[split_words(row[1]).count(term) for term in INSULTS] for row in rows]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + (term_counts > 0).sum(axis=0)))
    tfidf = (1 + np.log(np.maximum(term_counts, 1))) * (term_counts > 0) * idf
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-9)
    for row in (row for row in scored_rows if row.predicted):
        similarities = tfidf[:300] @ tfidf[row.doc_id]
        top_similarities = sorted(similarities[similarities > 0], reverse=True)[:25]
        assert [example.similarity for example in row.evidence] == pytest.approx(
            top_similarities
        )
        assert all(
            example.similarity == pytest.approx(similarities[example.doc_id])
            for example in row.evidence
        )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(3, 0), (4, 0)], 0.25)],
    ids=["no labels", "one class"],
)
def test_score_is_constant_without_discriminative_terms(corpus, table, labels, score):
    docs_df = corpus(make_documents(EDGE_CASE_TEXTS))
    scored_rows = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(labels, LABEL_SCHEMA))
    ).collect()
    assert [(row.score, row.evidence) for row in scored_rows] == [
        (pytest.approx(score, abs=1e-3), [])
    ] * len(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(corpus, table):
    assert (
        score_toxicity(
            corpus([]), fit_toxicity(corpus([]), table([(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark):
    labels_df = spark.read.parquet(f"{get_sample_dir('sf0.1')}/labels.parquet")
    held_out_pdf = (
        toxicity_scores(spark, get_sample_dir("sf0.1"))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.85
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.97
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.01
    )
