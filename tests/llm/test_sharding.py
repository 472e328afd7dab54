"""Tests for the balance and stability of shard assignment."""

from collections import Counter

import pytest

from fleetgauge.llm.queries import document_shards
from fleetgauge.llm.sharding import assign_shards, lookup_table, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


def test_slots_are_evenly_distributed_across_shards():
    slots_per_shard = Counter(lookup_table(range(50), 10_007))
    assert sorted(slots_per_shard) == list(range(50))
    assert max(slots_per_shard.values()) - min(slots_per_shard.values()) == 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = lookup_table(range(50))
    after = lookup_table(set(range(50)) - {17})
    n_reassigned = sum(
        old != new for old, new in zip(before, after, strict=True) if old != 17
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 100), (0, 101), (102, 101), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(range(shards), slots)


def test_writes_each_row_to_shard_mapped_to_its_slot(spark, corpus, tmp_path):
    rows = make_documents(EDGE_CASE_TEXTS + ["text"] * 2000) * 2 + [(None,) * 5] * 2
    sharded_df = assign_shards(
        corpus(rows).withColumnRenamed("key", "shard"), [2, 3, 5, 7], slots=503
    )
    write_shards(sharded_df, f"{tmp_path}/out")
    written_rows = spark.read.parquet(f"{tmp_path}/out").collect()
    shard_by_slot = lookup_table([7, 5, 3, 2], 503)
    assert Counter(tuple(row[:5]) for row in written_rows) == Counter(rows)
    assert all(row.shard == shard_by_slot[row.slot] for row in written_rows)
    assert len({(row.doc_id, row.slot) for row in written_rows}) == len(rows) / 2
    assert min(Counter(row.shard for row in written_rows).values()) > 0.2 * len(rows)


def test_empty_input_returns_no_rows(corpus):
    assert assign_shards(corpus([]), range(4)).collect() == []


def test_shard_assignment_avoids_python_udfs_and_shuffles(spark, sample_tables):
    plan = (
        document_shards(spark, sample_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "partitioning(")
    )
