"""Exact top-k inner product search over sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.arrays import offsets_to_row_indices, concat_ranges, row_sums

# Allow for floating-point error: upper bounds and scores sum the same products in different orders.
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format: `terms` and positive `weights`, delimited by row `offsets`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of `block_rows` rows and stores each block's max weight."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_rows: int = 64) -> None:
        self.block_rows = block_rows
        self.n_blocks = len(vectors) // block_rows + 1
        order = np.argsort(vectors.terms, kind="stable")
        self.rows = offsets_to_row_indices(vectors.offsets, np.int32)[order]
        self.weights = vectors.weights[order]
        cells = vectors.terms[order] * self.n_blocks + self.rows // block_rows
        self.cell_offsets = np.searchsorted(
            cells, np.arange(n_terms * self.n_blocks + 1)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.reshape(-1), cells, self.weights)

    def _score_blocks(
        self, queries: SparseRows, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score each query in `query_ids` against the rows of its corresponding block in `blocks`."""
        sizes = np.diff(queries.offsets)[query_ids]
        entries = concat_ranges(queries.offsets[query_ids], sizes)
        slots = np.repeat(np.arange(len(query_ids)), sizes)
        cells = queries.terms[entries] * self.n_blocks + blocks[slots]
        lengths = self.cell_offsets[cells + 1] - self.cell_offsets[cells]
        postings = concat_ranges(self.cell_offsets[cells], lengths)
        score_indices = (
            np.repeat(slots, lengths) * self.block_rows
            + self.rows[postings] % self.block_rows
        )
        products = np.repeat(queries.weights[entries], lengths) * self.weights[postings]
        return np.bincount(
            score_indices, products, len(query_ids) * self.block_rows
        ).reshape(len(query_ids), -1)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` rows and scores, ordered by descending score, then ascending row index.

        Each query scans blocks in descending order of their score upper bound, and stops at the first that cannot
        reach its kth best score. If fewer than `k` rows share a term with it, results are padded with row -1, score 0.
        """
        bounds = (
            row_sums(
                self.maxima[queries.terms] * queries.weights[:, None], queries.offsets
            )
            * _ROUNDING_MARGIN
        )
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            active = active[
                bounds[active, next_blocks[active]] > top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            rows = np.hstack(
                [
                    top_rows[active],
                    blocks[:, None] * self.block_rows + np.arange(self.block_rows),
                ]
            )
            scores = np.hstack(
                [top_scores[active], self._score_blocks(queries, active, blocks)]
            )
            top_k = np.lexsort((rows, -scores), axis=1)[:, :k]
            top_rows[active], top_scores[active] = (
                np.take_along_axis(values, top_k, 1) for values in (rows, scores)
            )
        return top_rows, top_scores
