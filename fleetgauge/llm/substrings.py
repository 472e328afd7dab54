"""Substring deduplication: remove passages found in an earlier document, using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, so it is built as independent subtrees, one per prefix.
Each prefix is extended until its suffixes fit in a task (Mansour et al., "ERA", VLDB 2011).

The tree is sparse but lossless. Each window of `min_words` words is represented by one suffix that starts in its
first half, chosen only by the window's content (a minimizer), so identical windows go to the same subtree. The
leading words of that suffix, which lie entirely inside the window, are its *stem*. Suffixes are partitioned by
hash, but a subtree compares the actual words. Digests are only compared across the salted partitions of a subtree
that no prefix can split.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from fleetgauge.llm.arrays import (
    bounded_slices,
    coverage_mask,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_minima,
)
from fleetgauge.llm.frames import (
    Stage,
    join_results,
    materialize,
    map_groups,
    scratch,
    with_struct_fields,
)
from fleetgauge.llm.suffix_tree import MATCH_SCHEMA, find_repeats
from fleetgauge.llm.text import (
    Words,
    to_binary_array,
    to_list_array,
    to_struct_array,
    text_batches,
    text_udf,
)

# Prefixes to try before falling back to the full stem, with their lengths in words.
_PREFIXES = {"prefix_1": 1, "prefix_2": 2, "prefix_4": 4, "prefix_8": 8}
_MIN_GROUP_SUFFIXES = 100
_SUFFIX_BATCH_BYTES = 8 * 2**20
_LAST_ID = 2**63 - 1

_PLACES = (
    "doc long, version long, start int, lead int, windows int, stem long, "
    + ", ".join(f"{name} int" for name in _PREFIXES)
)
_SUFFIXES = "doc long, version long, start int, lead int, group long, partial boolean, text binary"
_CUT = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def _document_key() -> dict[str, Column]:
    """Return the key columns: `doc` orders documents (nulls last), and `version` separates texts that share an id."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_LAST_ID)),
        "version": xxhash64("text"),
    }


def _locate_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same minimizer suffix, with hashes of that suffix's prefixes."""
    stem_words = (min_words + 1) // 2
    for batch in text_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes()
        stem_hashes = window_hashes(hashes, stem_words)
        packed_keys = stem_hashes >> 32 << 32 | np.arange(
            len(stem_hashes), dtype=np.uint64
        )
        windows, _ = words.windows(min_words)
        minimizers = window_minima(packed_keys, min_words - stem_words + 1)[
            windows
        ].astype(np.uint32)
        runs = run_offsets(minimizers)
        run_starts, anchors = windows[runs[:-1]], minimizers[runs[:-1]]
        rows = np.searchsorted(words.offsets, run_starts, "right") - 1
        prefixes = {
            name: window_hashes(hashes, min(size, stem_words))[anchors]
            for name, size in _PREFIXES.items()
        }
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "version": batch["version"].take(rows),
                "start": (run_starts - words.offsets[rows]).astype(np.int32),
                "lead": (anchors - run_starts).astype(np.int32),
                "windows": np.diff(runs).astype(np.int32),
                "stem": stem_hashes[anchors].view(np.int64),
                **{name: values.astype(np.int32) for name, values in prefixes.items()},
            }
        )


def _prefix_groups(
    suffix_locations: DataFrame, max_suffixes: int, stage: Stage
) -> DataFrame:
    """For each stem shared by multiple documents, find the shortest `prefix` whose suffixes fit in a task.

    Other stems cannot produce a match between documents. If even the full stem is too frequent, as in a heavily
    duplicated passage, its subtree is split into `shares` salted partitions.
    """
    shared_stems = stage(
        suffix_locations.groupBy("stem", *_PREFIXES)
        .agg(
            count("*").alias("suffixes"),
            (F.min("doc") < F.max("doc")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    num_partitions = int(
        suffix_locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    suffixes_per_partition = (
        shared_stems.agg(F.sum("suffixes")).first()[0] or 0
    ) // num_partitions
    limit = min(max_suffixes, max(suffixes_per_partition, _MIN_GROUP_SUFFIXES))

    prefixes = shared_stems.select(
        "stem",
        "suffixes",
        posexplode(array(*_PREFIXES, "stem")).alias("level", "prefix"),
    )
    split_counts = prefixes.groupBy("level", "prefix").agg(
        ceil(F.sum("suffixes") / limit).alias("shares")
    )
    return (
        prefixes.join(
            stage(split_counts.filter("shares > 1")), ["level", "prefix"], "left"
        )
        .filter(col("shares").isNull() | (col("level") == len(_PREFIXES)))
        .groupBy("stem")
        .agg(
            min_by("prefix", "level").alias("prefix"),
            F.min(coalesce("shares", lit(1))).alias("shares"),
        )
    )


def _find_candidate_suffixes(
    texts: DataFrame, min_words: int, max_suffixes: int, stage: Stage
) -> DataFrame:
    """Collect the potentially duplicated `suffixes` of each document that has any, each tagged with its group."""
    suffix_locations = stage(
        texts.mapInArrow(partial(_locate_suffixes, min_words=min_words), _PLACES)
    )
    salt = pmod(xxhash64("doc", "version", "start"), "shares")
    group = xxhash64("prefix", salt).alias("group")
    suffix = struct(
        "start", "lead", "windows", group, (col("shares") > 1).alias("partial")
    )
    candidates = suffix_locations.join(
        stage(_prefix_groups(suffix_locations, max_suffixes, stage)), "stem"
    )
    return candidates.groupBy("doc", "version").agg(
        collect_set(suffix).alias("suffixes")
    )


def _read_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate suffix, with the text of the windows it represents."""
    for batch in text_batches(batches):
        words = Words(batch["text"])
        rows = batch["suffixes"].value_parent_indices().to_numpy()
        start, lead, windows, group, is_partial = batch["suffixes"].flatten().flatten()
        run_starts = words.offsets[rows] + start.to_numpy()
        byte_starts, byte_ends = (
            words.starts[run_starts],
            words.ends[run_starts + windows.to_numpy() + min_words - 2],
        )
        fields = {"start": start, "lead": lead, "group": group, "partial": is_partial}
        suffixes = pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "version": batch["version"].take(rows),
                **fields,
            }
        )
        data = words.data.tobytes()
        for chunk in bounded_slices(byte_ends - byte_starts, _SUFFIX_BATCH_BYTES):
            passages = [
                data[begin:end]
                for begin, end in zip(
                    byte_starts[chunk].tolist(), byte_ends[chunk].tolist()
                )
            ]
            yield suffixes[chunk].append_column("text", pa.array(passages, pa.binary()))


def _merge_partial_matches(matches: DataFrame, stage: Stage) -> DataFrame:
    """Union the matches confirmed within a subtree with windows found in an earlier document in another partition."""
    partial_matches = matches.filter(col("label").isNotNull())
    doc_ranges = partial_matches.groupBy("label").agg(
        F.min("doc").alias("earliest"), F.max("doc").alias("latest")
    )
    duplicates = partial_matches.join(
        stage(doc_ranges.filter("earliest < latest")), "label"
    ).filter("earliest < doc")
    return matches.filter(col("label").isNull()).unionByName(
        duplicates.select(matches.columns)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in `spans` from each text, along with their trailing whitespace."""
    words = Words(texts)
    doc_offsets = words.offsets[spans.value_parent_indices().to_numpy()]
    removed_mask = coverage_mask(
        *(doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()),
        len(words),
    )
    runs = np.union1d(run_offsets(removed_mask), words.offsets)
    is_removed_run = removed_mask[runs[:-1]]
    starts = runs[:-1][is_removed_run]
    ends = runs[1:][is_removed_run]
    rows = np.searchsorted(words.offsets, starts, "right") - 1

    text_starts = words.byte_offsets[:-1] + 1
    text_ends = words.byte_offsets[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[rows]
    )
    span_byte_indices = concat_ranges(
        words.starts[starts], span_byte_ends - words.starts[starts]
    )
    dropped_indices = np.sort(
        np.concatenate([text_starts - 1, text_ends, span_byte_indices])
    )
    remaining_offsets = words.byte_offsets - np.searchsorted(
        dropped_indices, words.byte_offsets
    )
    remaining_texts = to_binary_array(
        remaining_offsets, np.delete(words.data, dropped_indices)
    )
    removed_spans = to_struct_array(
        start=starts - words.offsets[rows], end=ends - words.offsets[rows]
    )
    return to_struct_array(
        text=pc.if_else(
            texts.is_null(), None, remaining_texts.cast(pa.binary()).view(pa.string())
        ),
        n_words=words.counts,
        n_removed=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        removed_spans=to_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), removed_spans
        ),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_group_suffixes: int = 20_000
) -> DataFrame:
    """Remove from each `text` all passages of at least `min_words` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and duplicates are detected on the original input.
    Every row is returned with its remaining `text`, its `n_words` before removal, `n_removed`, and `removed_spans`:
    the maximal half-open ranges of removed word positions. `max_group_suffixes` is an approximate limit on the
    suffixes a task holds at a time and does not affect the result.

    A null text stays null and has no words. Repeats within one document are kept. Rows with the same id are each
    processed on their own text and are not deduplicated against each other; null ids sort last. Long texts are not
    truncated, other columns pass through unless an output column has the same name, and empty input gives empty
    output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = docs.sparkSession
    doc_key = _document_key()
    texts = docs.select(
        *(column.alias(name) for name, column in doc_key.items()), "text"
    )
    with scratch(spark) as stage:
        with scratch(spark) as temp_stage:
            candidates = stage(
                _find_candidate_suffixes(
                    texts, min_words, max_group_suffixes, temp_stage
                )
            )
        candidate_docs = texts.join(candidates, list(doc_key)).dropDuplicates(
            list(doc_key)
        )
        suffixes = candidate_docs.mapInArrow(
            partial(_read_suffixes, min_words=min_words), _SUFFIXES
        )
        find_matches = partial(find_repeats, min_words=min_words)
        matches = stage(
            map_groups(
                suffixes.withColumn("weight", lit(1)),
                find_matches,
                MATCH_SCHEMA,
                max_group_suffixes,
            )
        )
        matches_by_doc = _merge_partial_matches(matches, stage).groupBy(*doc_key)
        spans = materialize(
            matches_by_doc.agg(
                collect_list(struct("start", "end")).alias("removed_spans")
            )
        )
    return with_struct_fields(
        join_results(docs, spans, **doc_key),
        text_udf(_remove_spans, _CUT)("text", "removed_spans"),
    )
