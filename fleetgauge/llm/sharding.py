"""Balanced, stable shard assignment with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Rows are assigned with built-in functions only. The lookup table depends on the shard ids, never on the data.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from fleetgauge.llm.frames import join_results

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**20


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return all slots in a shard's preference order. Any step size visits every slot because `slots` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard table by giving each shard its next preferred free slot in round-robin order.

    Slot counts per shard differ by at most one, and adding or removing a shard moves few slots among the others.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(shards) <= slots:
        raise ValueError(f"There must be between 1 and {slots} shards")
    shard_by_slot: dict[int, int] = {}
    round_robin = cycle((shard, _slot_permutation(shard, slots)) for shard in shards)
    for shard, preferred_slots in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add the `slot` that each row's `key` hashes to and the `shard` that owns it, without a shuffle.

    The lookup table has at most `MAX_SLOTS` rows and is broadcast. Keep `slots` fixed when the shards change, and
    at least 100 times the shard count. Rows with equal keys share a shard, as do all rows with a null key. No other
    column is read, and existing `slot` or `shard` columns are replaced. Empty input gives empty output.
    """
    shard_by_slot = from_json(
        lit(json.dumps(lookup_table(shards, slots))), "array<int>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    hashed = df.withColumn("slot", pmod(xxhash64(key), lit(slots)).cast("int"))
    return join_results(hashed, broadcast(lookup_df), slot=col("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`. Large shards are split across multiple tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
