"""Distributed connected components, from an edge list or from candidate pairs too numerous to materialize."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetgauge.llm.arrays import run_offsets
from fleetgauge.llm.frames import Stage, map_groups

# A link is a directed edge from a node to a node with a smaller ID.
LINK_SCHEMA = "node long, component long"

# Takes a table and returns a predicate that maps two arrays of row indices to a mask of the matching pairs.
Matcher = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class TaskSizes:
    """Approximate per-task limits for comparing rows and merging links. They do not affect results."""

    shard_rows: int = 256
    shard_weight: int = 1_000_000
    links: int = 1_000_000


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with vectorized union-find. `roots` maps each element to the minimum of its set."""
    while True:
        left, right = roots[left], roots[right]
        if np.array_equal(left, right):
            return roots
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _build_star_links(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[leaves], "component": nodes[roots[leaves]]})


def _contract_links(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about `max_links` links into a star forest with the same connectivity."""
    batches = iter(batches)
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < max_links
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield from _build_star_links(
            nodes, _union_pairs(np.arange(len(nodes)), *indices.reshape(2, -1))
        ).to_batches()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has degree 1."""
    endpoints = links.select(
        posexplode(array("component", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").count() == 0


def _alternating_star_step(links: DataFrame, stage: Stage) -> DataFrame:
    """Run one step of the alternating star algorithm (Kiveris et al., 2014) without collecting adjacency lists."""
    min_neighbours = stage(links.groupBy("node").agg(F.min("component").alias("least")))
    siblings = (
        links.join(min_neighbours, "node")
        .filter("component != least")
        .select("component", "least")
    )
    relinked = min_neighbours.union(siblings).toDF("node", "component")
    with_grandparents = relinked.join(
        min_neighbours.toDF("component", "least"), "component", "left"
    )
    return with_grandparents.select(
        "node", coalesce("least", "component").alias("component")
    ).distinct()


def connected_components(
    links: DataFrame, stage: Stage, max_links: int = TaskSizes.links
) -> DataFrame:
    """Return `LINK_SCHEMA` rows linking each non-root node to its root, the smallest node in its component.

    Each task contracts its links locally, and repeated pointer jumping merges components across partitions.
    """
    while True:
        links = stage(links.select("node", "component"))
        n_partitions = links.count() // max_links + 1
        links = stage(
            links.coalesce(n_partitions).mapInArrow(
                partial(_contract_links, max_links=max_links), LINK_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        links = _alternating_star_step(links, stage)


def _build_spanning_forest(rows: pa.Table, matcher: Matcher) -> pa.Table:
    """Build a forest that connects the matching pairs in each group, skipping pairs that are already connected.

    Two rows are a candidate pair if their `side` values sum to 0: both 0, or 1 and -1.
    """
    is_match = matcher(rows)
    nodes, node_indices = np.unique(rows["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    side = rows["side"].to_numpy()
    group_offsets = run_offsets(rows["group"].to_numpy())
    group_ends = np.repeat(group_offsets[1:], np.diff(group_offsets))
    active = np.arange(len(rows))
    for gap in range(1, np.diff(group_offsets).max()):
        active = active[active + gap < group_ends[active]]
        is_disconnected = (
            roots[node_indices[active]] != roots[node_indices[active + gap]]
        )
        candidates = active[is_disconnected & (side[active] + side[active + gap] == 0)]
        if len(candidates):
            matched = candidates[is_match(candidates, candidates + gap)]
            roots = _union_pairs(
                roots, node_indices[matched], node_indices[matched + gap]
            )
    return _build_star_links(nodes, roots)


def _hash_bucket(count_col: str, seed: int) -> Column:
    return pmod(xxhash64("node", "version", lit(seed)), count_col)


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    stage: Stage,
    sizes: TaskSizes,
    known: DataFrame | None = None,
) -> DataFrame:
    """Compute `connected_components` over the `known` links and all within-group pairs that `matcher` accepts.

    `members` needs the columns `group`, `node`, `version` (distinguishes rows of the same node) and `weight`
    (memory cost), plus any that the matcher reads. Pairs are only generated inside tasks.

    A group too large for one task is hash-partitioned into shards twice, with different seeds, which connects nearly
    all of a large cluster of similar rows in linear time. Rows still outside the group's largest component are then
    replicated to every shard. Each pair is therefore either compared or already connected, so no link is missed.
    """

    def find_links(rows: DataFrame, *tile_keys: Column | str) -> DataFrame:
        tiles = rows.withColumn("group", xxhash64("group", *tile_keys)).select(
            *members.columns, "component", "side"
        )
        return map_groups(
            tiles,
            partial(_build_spanning_forest, matcher=matcher),
            LINK_SCHEMA,
            sizes.shard_weight,
        )

    def count_shards(rows: Column, weight: Column) -> Column:
        return least(
            rows, ceil(greatest(rows / sizes.shard_rows, weight / sizes.shard_weight))
        )

    members = stage(members)
    shard_counts = members.groupBy("group").agg(
        count_shards(count("*"), F.sum("weight")).alias("shards")
    )
    large_groups = stage(shard_counts.filter("shards > 1"))
    shard_ids = when(
        col("shards").isNotNull(),
        array(_hash_bucket("shards", 0), col("shards") + _hash_bucket("shards", 1)),
    )
    sharded = members.join(large_groups, "group", "left").withColumn(
        "shard", explode_outer(shard_ids)
    )
    links = find_links(
        sharded.withColumns({"component": col("node"), "side": lit(0)}), "shard"
    )
    components = connected_components(
        links if known is None else links.unionByName(known), stage, sizes.links
    )
    if large_groups.isEmpty():
        return components

    labelled = members.join(large_groups, "group").join(components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_sizes = labelled.groupBy("group", "component").agg(
        count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    largest = F.max(struct("rows", "weight", "component"))
    n_probe_shards = count_shards(
        F.sum("rows") - largest["rows"], F.sum("weight") - largest["weight"]
    )
    unresolved = component_sizes.groupBy("group").agg(
        largest["component"].alias("main"), n_probe_shards.alias("packs")
    )
    unresolved = stage(unresolved.filter("packs > 0"))
    if unresolved.isEmpty():
        return components

    candidates = labelled.join(unresolved, "group")
    build_side = candidates.withColumn("pack", _explode_buckets("packs")).withColumns(
        {"shard": _hash_bucket("shards", 0), "side": lit(1)}
    )
    residual_rows = candidates.filter("component != main").withColumn(
        "shard", _explode_buckets("shards")
    )
    probe_side = residual_rows.withColumns(
        {"pack": _hash_bucket("packs", 2), "side": lit(-1)}
    )
    cross_shard_links = find_links(build_side.unionByName(probe_side), "shard", "pack")
    return connected_components(
        cross_shard_links.unionByName(components), stage, sizes.links
    )
