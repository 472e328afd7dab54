"""Tests for substring deduplication against a brute-force comparison of all word windows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries, substrings
from fleetgauge.llm.substrings import remove_repeated_passages
from fleetgauge.llm.suffix_tree import SuffixTree
from tests.llm.corpora import (
    make_documents,
    make_overlapping_documents,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows


def deduplicate_by_brute_force(rows, width):
    """Yield the document ID, word count, removed word count and retained words for each row."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text, *_ in rows
    ]
    min_rank_by_window = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - width + 1):
            min_rank_by_window.setdefault(words[start : start + width], rank)
    for doc_id, rank, words in docs:
        keep_mask = np.ones(len(words), bool)
        for start in range(len(words) - width + 1):
            keep_mask[start : start + width] &= (
                min_rank_by_window[words[start : start + width]] == rank
            )
        yield doc_id, len(words), int((~keep_mask).sum()), tuple(
            word for word, keep in zip(words, keep_mask) if keep
        )


@pytest.mark.parametrize(
    ("width", "group_limit"), [(50, 20_000), (50, 25), (3, 20_000)]
)
def test_deduplication_matches_brute_force(corpus, width, group_limit):
    rows = make_overlapping_documents(seed=width + group_limit)
    deduped_rows = remove_repeated_passages(corpus(rows), width, group_limit).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(deduplicate_by_brute_force(rows, width))
    assert all(
        sum(span.end - span.start for span in row.removed_spans) == row.n_removed
        for row in deduped_rows
    )
    assert {row.text for row in deduped_rows if not row.n_removed} <= {
        row[1] for row in rows
    }
    assert (
        {row["a.b"] for row in deduped_rows}
        == {row["version"] for row in deduped_rows}
        == {"extra"}
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(corpus):
    docs_df = corpus(
        make_documents(["a b c d", " x\n\na b c d\ty  b c d ", "b c d", None])
    )
    deduped_rows = (
        remove_repeated_passages(docs_df, min_words=3).orderBy("doc_id").collect()
    )
    assert [
        (row.text, [tuple(span) for span in row.removed_spans]) for row in deduped_rows
    ] == [
        ("a b c d", []),
        (" x\n\ny  ", [(1, 5), (6, 9)]),
        ("", [(0, 3)]),
        (None, []),
    ]


def test_passage_shared_by_all_documents_does_not_skew_groups(corpus, monkeypatch):
    def raise_with_max_group_size(suffixes_df, *_):
        raise InterruptedError(
            max(row["count"] for row in suffixes_df.groupBy("group").count().collect())
        )

    rng = random.Random(1)
    passage = generate_words(rng, 60)
    monkeypatch.setattr(substrings, "map_groups", raise_with_max_group_size)
    with pytest.raises(InterruptedError) as exc_info:
        remove_repeated_passages(
            corpus(
                make_documents([generate_words(rng, 9) + passage for _ in range(900)])
            ),
            50,
            100,
        )
    assert exc_info.value.args[0] < 150


def test_split_subtree_deduplicates_passage_regardless_of_whitespace(corpus):
    rng = random.Random(2)
    passage = generate_words(rng, 50)
    whitespace_variants = [
        "".join(word + rng.choice([" ", "  ", "\n", "\t "]) for word in passage)
        for _ in range(200)
    ]
    deduped_df = remove_repeated_passages(
        corpus(
            make_documents(
                [f"own{n} {text}" for n, text in enumerate(whitespace_variants)]
            )
        ),
        50,
        10,
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (n, 50 * (n > 0)) for n in range(200)
    ]


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []


def test_leaves_share_ancestors_up_to_common_prefix_length():
    symbols = np.random.default_rng(0).choice([0, 1, 256], (60, 6)).astype(np.int32)
    tree = SuffixTree(symbols)
    for depth in range(7):
        nodes = tree.nodes_at(depth)
        prefixes = symbols[:, :depth]
        assert np.array_equal(
            nodes[:, None] == nodes, (prefixes[:, None] == prefixes).all(axis=2)
        )


def test_query_returns_digest_of_retained_words(spark, sample_tables):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    ]
    deduped_rows = deduplicate_by_brute_force(rows, 50)
    expected = [
        (*counts, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for *counts, words in deduped_rows
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, sample_tables)) == sorted(
        expected
    )
