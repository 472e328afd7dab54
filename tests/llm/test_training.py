"""Tests for hash-based sampling of labelled examples against a full sort."""

import pytest
from pyspark.sql.functions import col, format_string, xxhash64

from fleetgauge.llm.training import labelled_examples
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("size", [1, 300, 6000])
def test_samples_labelled_documents_with_smallest_hashes(spark, size):
    docs_df = spark.range(5000).select(
        col("id").alias("doc_id"), format_string("text %d", "id").alias("text")
    )
    labels_df = spark.range(1000, 100_000).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("toxic")
    )
    expected_df = (
        docs_df.filter("doc_id >= 1000").orderBy(xxhash64("doc_id")).limit(size)
    )
    assert collect_sorted_rows(
        labelled_examples(docs_df, labels_df, "toxic", size), "doc_id"
    ) == collect_sorted_rows(expected_df, "doc_id")
