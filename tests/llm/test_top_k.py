"""Tests for top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.top_k import Tiling, quantize, top_k
from tests.support import assert_same_table, collect_sorted_rows, run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def search(table, query_rows, candidate_rows, k, tiling=Tiling()):
    candidates_df = table(candidate_rows, VECTOR_SCHEMA).selectExpr(
        "*", "'extra' AS score", "'extra' AS query_id"
    )
    return collect_sorted_rows(
        top_k(
            table(query_rows, VECTOR_SCHEMA).toDF("query_id", "vector"),
            candidates_df,
            k,
            tiling,
        )
    )


def top_k_by_brute_force(query_rows, candidate_rows, k):
    hits = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    ("largest", "bins"), [(2, 8), (2**29, 2**16)], ids=["many ties", "beyond doubles"]
)
def test_results_match_brute_force_across_tiles(table, largest, bins):
    rng = random.Random(5)
    values = [-largest, -1, 0, 1, largest - 1, largest]
    candidate_rows = [
        (n, [largest] * 4 if n % 3 == 0 else rng.choices(values, k=n % 5))
        for n in range(200)
    ]
    candidate_rows += candidate_rows[:10]
    query_rows = candidate_rows[:200:10]
    invalid_rows = [(None, [1]), (900, None), (901, [1, None]), (902, [2**62])]
    actual = search(
        table,
        query_rows + query_rows[:2] + invalid_rows,
        candidate_rows + invalid_rows,
        7,
        Tiling(8, 60, bins),
    )
    assert actual == top_k_by_brute_force(query_rows, candidate_rows, 7)


def test_scores_just_above_narrowed_range_are_not_double_counted(table):
    candidate_rows = [(n, [n, 1]) for n in range(30)]
    query_rows = [(100 + shift, [1, shift]) for shift in range(-60, 60)]
    assert search(
        table, query_rows, candidate_rows, 10, Tiling(bins=7)
    ) == top_k_by_brute_force(query_rows, candidate_rows, 10)


def test_returns_all_candidates_when_fewer_than_k(table):
    rows = [(1, [3]), (2, [-2]), (3, [0])]
    assert search(table, rows, rows, 20) == top_k_by_brute_force(rows, rows, 20)


@pytest.mark.parametrize(
    ("asked", "offered"),
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_self_match_returns_no_rows(table, asked, offered):
    assert search(table, asked, offered, 3) == []


def test_quantize_rounds_down_and_drops_invalid_vectors(table):
    rows = [
        (1, [0.999, -0.001]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
        (6, []),
    ]
    assert collect_sorted_rows(
        quantize(table(rows, "vec_id long, embedding array<float>"))
    ) == [(1, [63, -1]), (6, [])]


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_sql(queries.NEAREST_VECTORS_SQL, sample_tables)
    assert_same_table(queries.nearest_vectors(spark, sample_tables), expected)
