"""Build a subtree of a corpus's sparse suffix tree and find the repeated word spans in it."""

import hashlib

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetgauge.llm.text import Words, to_utf8_bytes

MATCH_SCHEMA = "doc long, version long, start long, end long, label binary"


class SuffixTree:
    """A compressed trie over the rows of a symbol matrix.

    Stored as the sorted leaves plus the depth of the lowest common ancestor of each adjacent pair (an LCP array).
    An internal node of depth d corresponds to a maximal run of leaves whose LCP values are all at least d.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.leaves = np.argsort(symbols.view(f"S{symbols.strides[0]}").ravel())
        sorted_rows = symbols[self.leaves]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        self.branch_depths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), symbols.shape[1]
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each row, the ID of the shallowest node on its path with a depth of at least `depth`."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.branch_depths < depth)
        return node_ids


def _build_suffix_tree(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> SuffixTree:
    rows = sliding_window_view(np.pad(symbols, (0, depth)), depth)[starts]
    rows[np.arange(depth) >= lengths[:, None]] = -1
    return SuffixTree(rows)


def _window_digests(words: Words, starts: np.ndarray, width: int) -> pa.Array:
    """Return the SHA-256 digest, truncated to 128 bits, of each whitespace-normalized window of `width` words."""
    if not len(starts):
        return pa.array([], pa.binary())
    data, offsets = to_utf8_bytes(words.values(), b" ")
    bounds = zip(offsets[starts].tolist(), offsets[starts + width].tolist())
    return pa.array(
        [hashlib.sha256(data[begin:end]).digest()[:16] for begin, end in bounds],
        pa.binary(),
    )


def find_repeats(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Find word spans that also occur in a suffix with a smaller `doc`, and return them as `MATCH_SCHEMA` rows.

    Each suffix represents the windows in its `text`, which begins at word `start` of the document, `lead` words
    before the suffix itself. A window starting b words before the suffix is duplicated across the leaves under a
    node of depth `min_words - b` that also share those b words. A second tree, built over the preceding words in
    reverse, identifies those leaves. The union of a suffix's duplicate windows is its part of the enclosing maximal
    repeat.

    If a suffix is marked `partial`, its subtree is split across tasks. Its windows that are first occurrences within
    this task are therefore also returned, with a digest of their words as `label`, for deduplication across tasks.
    """
    suffixes = suffixes.sort_by("doc")
    doc, start, lead, is_partial = (
        suffixes[name].to_numpy() for name in ("doc", "start", "lead", "partial")
    )
    words = Words(suffixes["text"].combine_chunks())
    symbols = words.values().dictionary_encode().indices.to_numpy()
    anchors = words.offsets[:-1] + lead
    forward_tree = _build_suffix_tree(symbols, anchors, words.counts - lead, min_words)
    backward_tree = _build_suffix_tree(
        symbols[::-1], len(symbols) - anchors, lead, lead.max() + 1
    )

    first_window = np.full(len(doc), -1)
    last_window = np.full(len(doc), -1)
    pending_rows, pending_windows = [], []
    for lookback in range(lead.max() + 1):
        window = lead - lookback
        rows = np.flatnonzero((window >= 0) & (window + min_words <= words.counts))
        keys = (
            forward_tree.nodes_at(min_words - lookback)[rows] * len(doc)
            + backward_tree.nodes_at(lookback)[rows]
        )
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        is_repeat = doc[rows[first_indices]][group_ids] < doc[rows]
        repeats = rows[is_repeat]
        pending = rows[~is_repeat & is_partial[rows]]
        first_window[repeats] = window[repeats]
        last_window[repeats] = np.maximum(last_window[repeats], window[repeats])
        pending_rows.append(pending)
        pending_windows.append(window[pending])

    matched = np.flatnonzero(first_window >= 0)
    pending = np.concatenate(pending_rows)
    windows = np.concatenate(pending_windows)
    rows = np.concatenate([matched, pending])
    digests = _window_digests(words, words.offsets[pending] + windows, min_words)
    return pa.table(
        {
            "doc": doc[rows],
            "version": suffixes["version"].take(rows),
            "start": start[rows] + np.concatenate([first_window[matched], windows]),
            "end": start[rows]
            + np.concatenate([last_window[matched], windows])
            + min_words,
            "label": pa.concat_arrays([pa.nulls(len(matched), pa.binary()), digests]),
        }
    )
