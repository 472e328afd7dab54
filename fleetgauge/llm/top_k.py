"""Exact top-k search by inner product, with distributed histogram selection.

The query-candidate cross product is partitioned into tiles of bounded size. Each pass scores every tile and builds a
histogram per query over the range known to contain its kth best score. The merged histogram narrows that range to
one bin. Once the range is a single value, a final pass emits the scores at or above it. No other scores are shuffled.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm.frames import materialize, scratch

# Below this limit, scores and their differences fit in 64 bits.
MAX_SQUARED_NORM = 2.0**61
_SCORE_BATCH_SIZE = 2**19
_NO_SCORE = -(2**62)

_COUNTS_SCHEMA = "query_id long, version long, bin long, count long"
_HITS_SCHEMA = "query_id long, version long, vec_id long, score long"


@dataclass(frozen=True)
class Tiling:
    """Approximate query and candidate rows per tile, and the number of histogram bins. None affects the result."""

    queries: int = 4096
    candidates: int = 4096
    bins: int = 256


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return `vec_id` and an integer `vector`, floor(`scale` * x), for each `embedding` with only finite values."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    typed_df = df.select(
        col(id_column).cast("long"),
        col("vector").cast("array<long>"),
        squared_norm.alias("squares"),
    )
    return typed_df.filter(
        col(id_column).isNotNull() & (col("squares") < MAX_SQUARED_NORM)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of queries, each with its score matrix against all candidates."""
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"])
    n_dims = min(left.shape[1], right.shape[1])
    # Matrix multiplication is much faster on doubles than on integers, and is exact as long as no sum exceeds 2**53.
    dtype = (
        np.float64
        if int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) * n_dims
        < 2**53
        else np.int64
    )
    left = left[:, :n_dims].astype(dtype)
    right = right[:, :n_dims].astype(dtype).T
    query_ids = queries["query_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    batch_size = _SCORE_BATCH_SIZE // (len(candidates) + 1) + 1
    for start in range(0, max(len(queries), 1), batch_size):
        rows = slice(start, start + batch_size)
        scores = (left[rows] @ right).astype(np.int64)
        scores[query_ids[rows, None] == vec_ids] = _NO_SCORE
        yield queries[rows], scores


def _build_result_table(
    queries: pa.Table, rows: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "version": queries["version"].take(rows),
            **columns,
        }
    )


def _count_scores(
    queries: pa.Table, candidates: pa.Table, width: int, bin_width: int
) -> Iterator[pa.Table]:
    """Yield histograms of the scores in each query's range, keeping only the top bins needed to reach `wanted`."""
    n_bins = -(-width // bin_width)
    for batch, scores in _score_batches(queries, candidates):
        scores -= batch["low"].to_numpy()[:, None]
        in_range = (scores >= 0) & (scores < width)
        flat_indices = (scores // bin_width + np.arange(len(batch))[:, None] * n_bins)[
            in_range
        ]
        counts = np.bincount(flat_indices, minlength=len(batch) * n_bins).reshape(
            len(batch), n_bins
        )
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, columns = np.nonzero(
            (counts > 0) & (counts_above < batch["wanted"].to_numpy()[:, None])
        )
        yield _build_result_table(batch, rows, bin=columns, count=counts[rows, columns])


def _select_hits(queries: pa.Table, candidates: pa.Table) -> Iterator[pa.Table]:
    """Yield the candidates above each query's kth best score, plus up to `wanted` ties in ascending ID order."""
    candidates = candidates.sort_by("vec_id")
    for batch, scores in _score_batches(queries, candidates):
        threshold = batch["low"].to_numpy()[:, None]
        max_ties = batch["wanted"].to_numpy()[:, None]
        is_tie = scores == threshold
        rows, columns = np.nonzero(
            (scores > threshold) | (is_tie & (is_tie.cumsum(axis=1) <= max_ties))
        )
        yield _build_result_table(
            batch,
            rows,
            vec_id=candidates["vec_id"].to_numpy()[columns],
            score=scores[rows, columns],
        )


def _map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    grid: tuple[int, int],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `func` to every pair of a query block and a candidate block."""
    tile_rows, tile_columns = grid
    left = queries.withColumn(
        "tile_row", pmod(F.hash("query_id", "vector"), lit(tile_rows))
    )
    right = candidates.withColumn(
        "tile_column", pmod(F.hash("serial"), lit(tile_columns))
    )
    left = left.withColumn(
        "tile_column", explode(sequence(lit(0), lit(tile_columns - 1)))
    )
    right = right.withColumn("tile_row", explode(sequence(lit(0), lit(tile_rows - 1))))
    # Tiles are compute-heavy for their size in bytes, so fix the partition count to stop Spark coalescing them.
    n_partitions = min(
        tile_rows * tile_columns,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tile_keys = ["tile_row", "tile_column"]
    left, right = (
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: pa.concat_tables(
            func(query_block, candidate_block)
        ),
        schema,
    )


def _narrow_ranges(ranges: DataFrame, counts: DataFrame, bin_width: int) -> DataFrame:
    """Narrow each query's range to the bin of its kth best score, and set `wanted` to the hits needed from it."""
    query_keys = ["query_id", "version"]
    histogram = counts.groupBy(*query_keys, "bin").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*query_keys).orderBy(desc("bin"))
    cumulative = histogram.withColumns(
        {
            "above": F.sum("count").over(window) - col("count"),
            "is_last": lead("bin").over(window).isNull(),
        }
    )
    selected_bins = ranges.join(cumulative, query_keys).filter(
        "above < wanted AND (above + count >= wanted OR is_last)"
    )
    updates = {
        "low": col("low") + col("bin") * bin_width,
        "wanted": col("wanted") - col("above"),
    }
    return selected_bins.withColumns(updates).select(ranges.columns)


def _bin_widths(width: int, n_bins: int) -> list[int]:
    """Return the bin width for each pass, given an initial range of `width` scores.

    Each width divides the previous one. Otherwise the last bin would extend past its range and double-count the
    scores above it.
    """
    powers = (n_bins**exponent for exponent in itertools.count())
    return list(itertools.takewhile(lambda power: power < width, powers))[::-1]


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 20, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return each query's top `k` candidates by inner product (all if fewer) as `query_id`, `rank`, `vec_id`, `score`.

    `queries` needs a `query_id` column, `candidates` needs a `vec_id`, and both need an integer `vector`. Ties are
    broken by ascending `vec_id`, and a candidate with the same ID as the query is excluded.

    Shorter vectors are zero-padded. A row is dropped if its ID, its vector or any component is null, or if its
    squared norm is at least `MAX_SQUARED_NORM`. Duplicate candidates are kept, duplicate queries are deduplicated,
    and different vectors with the same `query_id` are ranked separately. Other columns are ignored. If either input
    is empty, the result is empty.
    """
    if k < 1 or tiling.bins < 2:
        raise ValueError("k must be at least 1, and a histogram needs at least 2 bins")
    with scratch(queries.sparkSession) as stage:
        valid_queries = stage(_filter_valid_vectors(queries, "query_id").distinct())
        valid_candidates = stage(
            _filter_valid_vectors(candidates, "vec_id").withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        (n_queries, max_query_sq_norm), (n_candidates, max_candidate_sq_norm) = (
            df.agg(count("*"), zeroifnull(F.max("squares"))).first()
            for df in (valid_queries, valid_candidates)
        )
        grid = (n_queries // tiling.queries + 1, n_candidates // tiling.candidates + 1)
        # Bound the scores using Cauchy-Schwarz, with a margin for rounding error in the norms.
        bound = math.ceil(math.sqrt(max_query_sq_norm * max_candidate_sq_norm) * 1.001)
        initial_state = {
            "version": xxhash64("vector"),
            "low": lit(-bound).cast("long"),
            "wanted": lit(k).cast("long"),
        }
        ranges, width = valid_queries.withColumns(initial_state), 2 * bound + 1
        for bin_width in _bin_widths(width, tiling.bins):
            count_func = partial(_count_scores, width=width, bin_width=bin_width)
            ranges = stage(
                _narrow_ranges(
                    ranges,
                    _map_tiles(
                        ranges, valid_candidates, grid, count_func, _COUNTS_SCHEMA
                    ),
                    bin_width,
                )
            )
            width = bin_width
        rank = row_number().over(
            Window.partitionBy("query_id", "version").orderBy(desc("score"), "vec_id")
        )
        hits = _map_tiles(ranges, valid_candidates, grid, _select_hits, _HITS_SCHEMA)
        return materialize(
            hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )
