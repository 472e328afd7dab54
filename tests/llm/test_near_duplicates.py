"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import near_duplicates
from fleetgauge.llm.components import (
    LINK_SCHEMA,
    TaskSizes,
    connected_components,
    link_within_groups,
)
from fleetgauge.llm.frames import scratch
from fleetgauge.llm.minhash import MinHash
from fleetgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from fleetgauge.llm.queries import near_duplicate_clusters
from tests.llm.corpora import make_documents, make_overlapping_documents, split_words
from tests.support import collect_sorted_rows


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def classes_by_brute_force(rows, width, min_percent):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text, *_ in rows]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if roots[left_id] != roots[right_id] and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize(
    ("scheme", "sizes"),
    [
        (MinHash(), TaskSizes()),
        (MinHash(3, 85), TaskSizes(shard_rows=8, shard_weight=20_000)),
    ],
    ids=["whole groups", "split groups"],
)
def test_clusters_match_brute_force(corpus, scheme, sizes):
    rows = make_overlapping_documents(seed=6)
    actual = near_duplicate_classes(corpus(rows), scheme, sizes).collect()
    assert Counter(map(tuple, actual)) == classes_by_brute_force(
        rows, scheme.shingle_words, scheme.min_percent
    )


def test_applies_exact_threshold_and_keeps_one_row_per_cluster(corpus):
    words_a = [f"a{n}" for n in range(100)]
    words_b = [f"b{n}" for n in range(100)]
    rows = make_documents([words_a, words_a[:80], words_b, words_b[:79], None, None])
    docs_df = (
        corpus(rows + rows[:1]).select("text", "*").toDF("copy", *corpus([]).columns)
    )
    deduplicated_df = drop_near_duplicates(docs_df, MinHash(shingle_words=1))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_boilerplate_causes_no_bucket_skew_or_missed_pairs_at_threshold(
    corpus, monkeypatch
):
    boilerplate = [f"common{n}" for n in range(45)]
    max_bucket_sizes = []
    texts = [boilerplate + [f"own{doc}-{n}" for n in range(55)] for doc in range(2000)]

    def link_and_record_bucket_size(members, *args, **kwargs):
        max_bucket_sizes.append(
            max(row["count"] for row in members.groupBy("group").count().collect())
        )
        return link_within_groups(members, *args, **kwargs)

    monkeypatch.setattr(
        near_duplicates, "link_within_groups", link_and_record_bucket_size
    )
    docs_df = corpus(make_documents(texts + [words[:80] for words in texts[:200]]))
    duplicates_df = near_duplicate_classes(docs_df, MinHash(shingle_words=1)).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "component_id") == [
        (2000 + n, n) for n in range(200)
    ]
    assert max(max_bucket_sizes) < 60


def test_handles_empty_input(corpus):
    assert near_duplicate_classes(corpus([])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimates_correct_for_hash_collisions(bits, shared):
    scheme = MinHash(shingle_words=1, bits=bits)

    def compute_signatures(offset):
        texts = [
            " ".join(f"{pair}-{n}" for n in range(offset, offset + 200))
            for pair in range(100)
        ]
        packed = scheme.sketch(pa.array(texts)).field("signature").to_pylist()
        assert {len(signature) for signature in packed} == {
            scheme.permutations * bits // 8
        }
        return np.array([np.frombuffer(signature, np.uint64) for signature in packed])

    estimates = scheme.estimate(compute_signatures(0), compute_signatures(200 - shared))
    assert estimates.mean() == pytest.approx(shared / (400 - shared), abs=0.025)


def test_connected_components_merges_long_chains_across_tasks(spark, table):
    rng = random.Random(7)
    chains = [rng.sample(range(start, start + 40), 40) for start in (0, 100)]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    rng.shuffle(edges)
    with scratch(spark) as stage:
        actual = collect_sorted_rows(
            connected_components(table(edges, LINK_SCHEMA), stage, max_links=10)
        )
    assert actual == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_query_matches_brute_force(spark, sample_tables):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    ]
    assert Counter(
        collect_sorted_rows(near_duplicate_clusters(spark, sample_tables))
    ) == classes_by_brute_force(rows, 3, 85)
