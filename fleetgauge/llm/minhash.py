"""Shingle sets and their b-bit MinHash sketches (Li and König, WWW 2010)."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import (
    bounded_slices,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    value_counts,
    window_hashes,
)
from fleetgauge.llm.text import (
    Words,
    to_binary_array,
    to_utf8_bytes,
    to_list_array,
    to_struct_array,
    text_slices,
)

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature binary, bands array<long>"
)

_SHINGLE_HASH_BATCH_SIZE = 512
_SHINGLE_COMPARE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `min_percent` percent. A signature stores the lowest `bits` bits of each of `permutations` MinHash values. A pair
    exactly at the threshold shares at least `min_shared_bands` LSH bands and passes the estimated similarity cutoff,
    each with a false negative probability of at most `miss`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 192
    bits: int = 2
    miss: float = 1e-6
    min_shared_bands: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )
        if (
            min(self.shingle_words, self.min_shared_bands) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and min_shared_bands must be at least 1, and min_percent from 1 to 100"
            )
        if self._assured_bands(1) < self.min_shared_bands:
            raise ValueError("So low a threshold needs more permutations")

    def _assured(self, trials: int, p: float) -> int:
        """Return the lower binomial quantile: the most successes reached with probability at least 1 - `miss`."""
        pmf = (
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n)
            for n in range(trials + 1)
        )
        return sum(cdf <= self.miss for cdf in accumulate(pmf))

    def _assured_bands(self, rows_per_band: int) -> int:
        return self._assured(
            self.permutations // rows_per_band,
            (self.min_percent / 100) ** rows_per_band,
        )

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies `min_shared_bands`, which gives the fewest false positives."""
        band_sizes = range(1, self.permutations + 1)
        return max(
            size
            for size in band_sizes
            if self._assured_bands(size) >= self.min_shared_bands
        )

    @property
    def shared_bands(self) -> int:
        """The number of bands that near-duplicates share with probability at least 1 - `miss`."""
        return self._assured_bands(self.band_rows)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from the number of matching bit fields, correcting for random collisions."""
        collision_probability = 2.0**-self.bits
        return (n_matches / self.permutations - collision_probability) / (
            1 - collision_probability
        )

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        match_probability = 1 - (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        return self._corrected(self._assured(self.permutations, match_probability))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of packed signatures by counting differing bit fields."""
        differences = left ^ right
        for step in range(self.bits.bit_length() - 1):
            differences |= differences >> 2**step
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.permutations - np.bitwise_count(differences & low_bit_mask).sum(axis=1)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A text shorter than a shingle is treated as one."""
        words = Words(texts, lower_ascii=True)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        return [
            (
                value_counts(shingles[start : end - self.shingle_words + 1])[0]
                if end - start >= self.shingle_words
                else window_hashes(hashes[start:end], end - start)
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash value per permutation, rehashed so that the low bits are independent."""
        multipliers = (
            splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )[:, None]
            | 1
        )
        minima = np.full((len(sets), self.permutations), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLE_HASH_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_HASH_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
        return splitmix64(
            minima + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's sketch as a `SKETCH_SCHEMA` struct."""
        sets = self.shingle_sets(texts)
        minima = self._minima(sets)
        row_indices = np.arange(len(sets) + 1)
        bit_fields = (minima & 2**self.bits - 1).reshape(len(sets), -1, 64 // self.bits)
        packed = np.bitwise_or.reduce(
            bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        n_bands, remainder = divmod(self.permutations, self.band_rows)
        band_keys = minima[:, remainder:].reshape(len(sets), n_bands, -1).sum(axis=2)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            set_digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            signature=to_binary_array(row_indices * packed.strides[0], packed).cast(
                pa.binary()
            ),
            bands=to_list_array(
                row_indices * n_bands, band_keys.ravel().view(np.int64)
            ),
        )

    def likely_pairs(
        self, table: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that flags row pairs in `table` as candidate near-duplicates by their `signature`."""
        signatures = (
            to_utf8_bytes(table["signature"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(table), -1)
        )
        threshold = self.min_estimate
        return (
            lambda left, right: self.estimate(signatures[left], signatures[right])
            >= threshold
        )

    def confirmed_pairs(
        self, table: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that verifies candidate pairs in `table` by exact Jaccard similarity on their `text`."""
        is_candidate = self.likely_pairs(table)
        texts = table["text"].combine_chunks()
        sets = _SetList(
            [
                shingles
                for chunk in text_slices(texts)
                for shingles in self.shingle_sets(texts[chunk])
            ]
        )

        def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_sizes, max_sizes = np.sort(
                [sets.sizes[left], sets.sizes[right]], axis=0
            )
            is_match = is_candidate(left, right) & (
                100 * min_sizes >= self.min_percent * max_sizes
            )
            n_shared = sets.overlaps(left[is_match], right[is_match])
            is_match[is_match] = 100 * n_shared >= self.min_percent * (
                (min_sizes + max_sizes)[is_match] - n_shared
            )
            return is_match

        return are_near_duplicates


class _SetList:
    """Sets with dictionary-encoded elements, so that a single sort can intersect many pairs."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        self._offsets = sizes_to_offsets(self.sizes)
        self._elements = np.unique(np.concatenate(sets), return_inverse=True)[1]

    def _tagged(self, set_ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[set_ids]
        return (
            np.repeat(np.arange(len(set_ids)) << 32, sizes)
            | self._elements[concat_ranges(self._offsets[set_ids], sizes)]
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_shared = np.zeros(len(left), np.int64)
        for chunk in bounded_slices(
            self.sizes[left] + self.sizes[right], _SHINGLE_COMPARE_BATCH_SIZE
        ):
            merged = np.sort(
                np.concatenate([self._tagged(left[chunk]), self._tagged(right[chunk])]),
                kind="stable",
            )
            duplicates = merged[1:][merged[1:] == merged[:-1]]
            n_shared[chunk] = np.bincount(
                duplicates >> 32, minlength=chunk.stop - chunk.start
            )
        return n_shared
