"""Tests for per-source size targets and the weighted sampling that meets them."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleetgauge.llm.mixing import apply_mix, cyclic_weights, plan_mix
from fleetgauge.llm.queries import planned_mix, source_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, split_words
from tests.support import collect_sorted_rows

WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(plan_rows):
    rows_by_source = {
        row.source: [other for other in plan_rows if other.source == row.source]
        for row in plan_rows
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )


def test_each_source_is_within_half_a_document_of_target(corpus):
    rng = random.Random(8)
    sources = ["hot"] * 6 + ["B", "a", "", "ｚ", "😀", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, rng.randrange(80))) for _ in range(500)),
    ]
    rows = [(n, text, None, rng.choice(sources), None) for n, text in enumerate(texts)]
    rows += [
        (None, "no id", None, "a", None),
        (900, None, None, "wordless", None),
        rows[3],
    ]
    plan_df = planned_mix(corpus(rows))
    plan_rows = plan_df.collect()
    assert [row.size for row in plan_rows] == [
        len(split_words(row.text)) for row in plan_rows
    ]
    assert len(plan_rows) == len(rows)
    assert_meets_targets(plan_rows)
    assert collect_sorted_rows(
        planned_mix(corpus(rows[::-1])), "doc_id", "copies"
    ) == collect_sorted_rows(plan_df, "doc_id", "copies")
    assert apply_mix(plan_df).agg(F.sum("size")).first()[0] == sum(
        row.taken for row in plan_rows
    )


def test_samples_higher_quality_documents_more_often(spark, table):
    quality = lit([1.0, 4.0, None, math.nan, -1.0])[col("id") % 5]
    docs_df = spark.range(500_000).withColumns(
        {"doc_id": col("id"), "text": lit("copy"), "quality": quality}
    )
    docs_df = docs_df.withColumns(
        {"size": lit(1), "source": expr("if(doc_id < 10, 'unweighted', 'web')")}
    )
    plan_df = plan_mix(docs_df, table([("web", 1.0)], WEIGHT_SCHEMA), budget_ratio=0.05)
    counts = dict(
        collect_sorted_rows(
            plan_df.groupBy((col("doc_id") % 5).alias("kind")).agg(
                F.sum("copies").alias("drawn")
            )
        )
    )
    assert (sum(counts.values()), counts[2], counts[3], counts[4]) == (25_000, 0, 0, 0)
    # A document of quality q is excluded with probability exp(-q * t), where t is constant within a source.
    assert math.log1p(-counts[1] / 100_000) / math.log1p(
        -counts[0] / 100_000
    ) == pytest.approx(4, rel=0.05)
    assert plan_df.filter("source = 'unweighted' AND copies > 0").isEmpty()


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    docs_df = table(
        [(name,) for name in (None, "😀", "ｚ", "a", "B", "a")], "source string"
    )
    assert dict(cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "ｚ": 1,
        "😀": 5,
        None: 2,
    }


def test_handles_empty_input(corpus):
    assert apply_mix(planned_mix(corpus([]))).collect() == []


def test_query_meets_targets(spark, sample_tables):
    assert_meets_targets(source_mix(spark, sample_tables).collect())
