"""Data skew detection, and skew-aware joins and aggregations.

A single ID can account for much of the fleet, because units that lose their settings all report under it.
These helpers only affect how work is partitioned; they never change results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fleetgauge.sources.tables import estimate_size_bytes, get_row_count_upper_bound
from fleetgauge.sources.workspace import cached, checkpoint_to_parquet

# Session config key for the maximum number of rows a task should receive from one group.
MAX_GROUP_ROWS = "spark.fleetgauge.maxGroupRows"

# Load factor column: estimated group size divided by the maximum. Null if the group is not skewed.
LOAD = "_load"

_SAMPLED_ROWS_PER_GROUP = 100
_MAX_BROADCAST_GROUPS = 2_000_000


def get_max_group_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS, "1000000"))


def _get_sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_GROUP / get_max_group_rows(rows))


def thin_sample(rows: DataFrame) -> DataFrame:
    """Return a sample of `rows` just large enough to decide how to partition them."""
    return rows.sample(fraction=_get_sample_fraction(rows), seed=0)


def find_skewed_groups(
    rows: DataFrame, *keys: Column | str, group_bound: float = math.inf
) -> DataFrame | None:
    """Return the groups too large for one task as a lookup for `with_load_factor`, or None if there are none.

    Group sizes are estimated from a sample. The scan is skipped only when the total row count or `group_bound`,
    the caller's upper bound on rows per group, is known to be within the limit.
    """
    if min(get_row_count_upper_bound(rows), group_bound) <= get_max_group_rows(rows):
        return None
    return _find_skewed_groups_in_sample(thin_sample(rows), *keys)


def _find_skewed_groups_in_sample(
    sample: DataFrame, *keys: Column | str
) -> DataFrame | None:
    fraction = _get_sample_fraction(sample)
    max_rows = get_max_group_rows(sample)
    groups = sample.groupBy(xxhash64(*keys).alias("_group"))
    with cached(
        groups.agg((count("*") / fraction / max_rows).alias(LOAD)).filter(col(LOAD) > 1)
    ) as load_factors:
        skewed_count = load_factors.count()
        if not skewed_count:
            return None
        skewed_groups = checkpoint_to_parquet(load_factors)
    return (
        broadcast(skewed_groups)
        if skewed_count <= _MAX_BROADCAST_GROUPS
        else skewed_groups
    )


def with_load_factor(
    rows: DataFrame, skewed_groups: DataFrame, *keys: Column | str
) -> DataFrame:
    """Add the `LOAD` column from the output of `find_skewed_groups` for the same keys."""
    return (
        rows.withColumn("_group", xxhash64(*keys))
        .join(skewed_groups, "_group", "left")
        .drop("_group")
    )


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, sample: DataFrame
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)` over all `rows`, optimized for high-cardinality keys.

    With mostly unique keys, Spark's map-side partial aggregation holds a whole input split in a hash table without
    reducing the shuffle. Instead, rows are first repartitioned to about `MAX_GROUP_ROWS` per partition.
    Only the few skewed keys still use map-side aggregation, so their rows do not all go to a single task.
    The partition count and skewed keys are estimated from `sample`, a `thin_sample` of the rows, which can be
    taken before any expensive conversion.
    """

    def aggregate_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggregates)

    with cached(sample.select(*keys)) as sampled_keys:
        num_partitions = math.ceil(
            sampled_keys.count() / _get_sample_fraction(rows) / get_max_group_rows(rows)
        )
        if num_partitions <= 1:
            return aggregate_by_keys(rows)
        skewed_groups = _find_skewed_groups_in_sample(sampled_keys, *keys)
    if skewed_groups is None:
        return aggregate_by_keys(rows.repartition(num_partitions, *keys))
    rows_with_load = with_load_factor(rows, skewed_groups, *keys)
    is_skewed = col(LOAD).isNotNull()
    non_skewed_rows = rows_with_load.filter(~is_skewed).repartition(
        num_partitions, *keys
    )
    return aggregate_by_keys(non_skewed_rows).unionByName(
        aggregate_by_keys(rows_with_load.filter(is_skewed))
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    group_bound: float = math.inf,
) -> DataFrame:
    """Join `facts`, which may be skewed on any join key, to a `lookup` table with few rows per key.

    Skew does not matter if `lookup` is small enough for Spark to broadcast. Otherwise, skewed keys are salted to
    spread their fact rows over as many tasks as needed, and the matching `lookup` rows are replicated per salt.
    `how` is `inner`, `left`, `left_semi` or `left_anti`. `group_bound` is an upper bound on fact rows per key.
    """
    skewed_groups = (
        None
        if can_broadcast(lookup)
        else find_skewed_groups(facts, *keys, group_bound=group_bound)
    )
    if skewed_groups is None:
        return facts.join(lookup, keys, how)
    num_salts = coalesce(ceil(2 * col(LOAD)), lit(1))
    cast_keys = [col(key).try_cast(facts.schema[key].dataType) for key in keys]
    # Unlike a random salt, the partition ID is deterministic across task retries.
    salted = with_load_factor(
        facts.withColumn("_part", spark_partition_id()), skewed_groups, *keys
    )
    salted = salted.withColumn("_salt", col("_part") % num_salts).drop("_part", LOAD)
    replicated = with_load_factor(lookup, skewed_groups, *cast_keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop(LOAD), [*keys, "_salt"], how).drop("_salt")
