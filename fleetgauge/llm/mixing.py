"""Mix sources to target weights: full epochs first, then weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis (2006). Each document's sampling key is an exponential variate divided by
its quality, and each source's documents are selected in key order until its word budget is exhausted.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm.arrays import row_sums
from fleetgauge.llm.frames import (
    Stage,
    join_results,
    materialize,
    scratch,
    with_struct_fields,
)
from fleetgauge.llm.text import Words, is_letter, to_struct_array, text_udf
from fleetgauge.operators.numbering import with_position

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    hashes = words.hashes()
    is_valid = is_letter(words.data[words.starts])
    bigram_starts, _ = words.windows(2)
    is_valid[bigram_starts + 1] &= hashes[bigram_starts] != hashes[bigram_starts + 1]
    return to_struct_array(
        size=words.counts,
        quality=row_sums(is_valid, words.offsets) / np.maximum(words.counts, 1),
    )


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add `size` (the word count) and a heuristic `quality` for corpora without a model-based score.

    Quality is the fraction of words that start with a letter and differ from the previous word. Both columns are 0
    for a null text.
    """
    return with_struct_fields(
        docs, text_udf(_compute_size_and_quality, "size long, quality double")("text")
    )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, with sources in code point order and nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    weight = lit([float(value) for value in weights])[col("Position") % len(weights)]
    return with_position(sources, "is_null", "source").select(
        "source", weight.alias("weight")
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight. Each pass caps sources that exceed their limit and redistributes the excess."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_words_per_weight = (
            (total_size * budget_ratio - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _sampling_key(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log(uniform) / least(quality, lit(MAX_QUALITY))


def _find_budget_cutoff(keyed_docs: DataFrame, step: Column) -> DataFrame:
    """Find the `step` where each source's cumulative size exceeds its `budget`, and the budget remaining before it."""
    step_sizes = keyed_docs.groupBy("source", "budget", step.alias("step")).agg(
        F.sum("size").alias("step_size")
    )
    preceding_size = F.sum("step_size").over(
        Window.partitionBy("source").orderBy("step")
    ) - col("step_size")
    return step_sizes.withColumn("budget", col("budget") - preceding_size).filter(
        "budget >= 0 AND budget < step_size"
    )


def _find_cutoff_keys(
    keyed_docs: DataFrame, sources: DataFrame, stage: Stage
) -> DataFrame:
    """Find the sampling key that exhausts each source's budget, and whether that document is included.

    To avoid sorting a source's n documents in a single task, sizes are first aggregated into about sqrt(n) key
    ranges, then by individual key within the range that contains the cutoff.
    """
    source = col("source")
    key_range = floor(log2("key") * ceil(sqrt("documents") / 16))
    with_budgets = join_results(
        keyed_docs, sources.select("source", "documents", "budget"), source=source
    )
    cutoff_ranges = stage(_find_budget_cutoff(with_budgets, key_range))
    candidates = join_results(with_budgets, cutoff_ranges, source=source).filter(
        key_range == col("step")
    )
    include_last = (col("budget") * 2 >= col("step_size")).alias("takes_last")
    return _find_budget_cutoff(candidates, col("key")).select(
        source, col("step").alias("last_key"), include_last
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix includes. `docs` also needs `source`, `size` and `quality`.

    A budget of `budget_ratio` times the total size is allocated by `weights` (columns `source` and `weight`). Each
    source is capped at `max_epochs` times its size, and the excess is redistributed. Adds `source_size`, `target`,
    `copies` and `taken` (`copies` times `size`). Documents are never split, so a source can miss its target by up to
    half a document. The result is deterministic for a given `seed`, regardless of row order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight and documents without a positive
    size get no copies. A null, NaN or non-positive quality is treated as `MIN_QUALITY`. Rows with the same ID, text
    and quality share a sampling key, so they are included or excluded together. Other columns are preserved unless
    an output has the same name. Empty input gives empty output.
    """
    source = col("source")
    size = greatest(col("size").cast("long"), lit(0))
    with scratch(docs.sparkSession) as stage:
        keyed_docs = stage(
            docs.select(source, size.alias("size"), _sampling_key(seed).alias("key"))
        )
        sizes = keyed_docs.groupBy(source).agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        positive_weights = (
            weights.filter("weight > 0")
            .groupBy(source)
            .agg(F.max("weight").cast("double").alias("weight"))
        )
        weighted_sources = stage(
            join_results(sizes, positive_weights, source=source).fillna(0.0, "weight")
        )
        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        sources = _with_targets(weighted_sources, budget_ratio, max_epochs).withColumns(
            {"epochs": epochs, "budget": col("target") - epochs * col("source_size")}
        )
        rule = struct("epochs", "last_key", "takes_last").alias("copies")
        with_cutoffs = join_results(
            sources, _find_cutoff_keys(keyed_docs, sources, stage), source=source
        )
        rules = materialize(with_cutoffs.select(source, "source_size", "target", rule))
    key = _sampling_key(seed)
    cutoff_key = col("copies.last_key")
    is_sampled = (key < cutoff_key) | ((key == cutoff_key) & col("copies.takes_last"))
    copies = when(
        size > 0, col("copies.epochs") + when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    return (
        join_results(docs, rules, source=source)
        .withColumn("copies", copies)
        .withColumn("taken", col("copies") * size)
    )


def apply_mix(mix_plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row of the `plan_mix` output `copies` times, number the copies by `epoch`, and shuffle them."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    shuffle_key = xxhash64("doc_id", "text", "epoch", lit(seed))
    return (
        mix_plan.filter("copies > 0")
        .withColumn("epoch", epochs)
        .repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
    )
