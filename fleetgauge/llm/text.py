"""Split batches of texts into flat arrays of words and characters. Null texts are treated as empty."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from fleetgauge.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    span_hashes,
)

# Process texts in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**18
_BYTES_PER_ROW = 64


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` bytes each, without splitting any text."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, target_bytes
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` bytes in its `text` column."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], target_bytes))


def text_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any additional columns."""

    def apply(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = [
            func(texts[rows], *(column[rows] for column in extra_columns))
            for rows in text_slices(texts)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from 64-bit offsets and a byte buffer."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_utf8_bytes(
    texts: pa.Array, padding: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, with `padding` on both sides of each text."""
    pad = pa.scalar(padding, pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    joined = pc.binary_join_element_wise(
        pad, texts.cast(pa.large_binary()), pad, separator, null_handling="replace"
    )
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def to_code_points(
    texts: pa.Array, padding: str, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, with `padding` on both sides of each text."""
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    padded = [padding + (text.lower() if lower else text) + padding for text in decoded]
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), sizes_to_offsets(
        [len(text) for text in padded]
    )


def hash_character_ngrams(
    code_points: np.ndarray, max_n: int, bits: int
) -> Iterator[np.ndarray]:
    """Yield a `bits`-bit hash of the character n-gram ending at each position, for n from 1 to `max_n`.

    The first positions wrap around, so pad texts with `max_n - 1` characters to keep their hashes independent.
    """
    hashes = np.zeros(len(code_points), np.uint32)
    for _ in range(max_n):
        hashes = (np.roll(hashes, 1) + code_points) * np.uint32(0x9E3779B1)
        yield hashes >> (32 - bits)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII letters or non-ASCII."""
    return ((data | 32) - ord("a") < 26) | (data >= 128)


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & (data - ord("\t") > 4)


class Words:
    """Texts split into words: runs of bytes matching the `inside` predicate (by default, all but ASCII whitespace).

    Word `i` is `data[starts[i]:ends[i]]`, and `offsets` gives each text's range of words. In `data`, each text is
    padded with a newline on both sides and spans `byte_offsets[row]` to `byte_offsets[row + 1]`.
    """

    def __init__(
        self,
        texts: pa.Array,
        lower_ascii: bool = False,
        inside: Callable = is_not_space,
    ) -> None:
        data, self.byte_offsets = to_utf8_bytes(texts, b"\n")
        self.data = (
            data | (data - ord("A") < 26) * np.uint8(32) if lower_ascii else data
        )
        self._edges = np.flatnonzero(np.diff(inside(self.data))) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def values(self) -> pa.LargeBinaryArray:
        words_and_separators = to_binary_array(
            np.append(self._edges, len(self.data)), self.data
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of `width` words within a text, and the offsets per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)
