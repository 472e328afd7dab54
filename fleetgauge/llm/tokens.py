"""Encode batches of texts as token IDs using a `tokenizers` file."""

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fleetgauge.llm.arrays import sizes_to_offsets, row_sums
from fleetgauge.llm.text import (
    to_binary_array,
    to_utf8_bytes,
    to_list_array,
    text_slices,
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# The byte-level BPE pre-tokenization pattern, and the bytes that the tokenizer file stores without remapping.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The UTF-8 bytes of printable ASCII and U+00C0 to U+04FF, which all regex engines classify the same way.
_ORDINARY_BYTES = [*range(0x21, 0x7F), *range(0x80, 0xC0), *range(0xC3, 0xD4)]
_MAX_ORDINARY_WORD_BYTES = 256


def _byte_ranks(tokenizer: Tokenizer, tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to IDs for a plain byte-level BPE tokenizer with IDs in merge order; otherwise return None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not (
        isinstance(tokenizer.model, BPE)
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
    ):
        return None
    added_tokens_match_spaces = any(
        " " in token.content or token.rstrip for token in added_tokens.values()
    )
    if (
        tokenizer.normalizer
        or pre_tokenizer.add_prefix_space
        or added_tokens_match_spaces
    ):
        return None
    model = json.loads(tokenizer_json)["model"]
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if rank not in added_tokens
    }
    if merge_ids != list(range(256, len(vocab))):
        return None
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 256)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocab.items()
    }


class Encoder:
    """A batch encoder that produces exactly the same IDs as the tokenizer, without adding special tokens.

    A plain byte-level tokenizer encodes each space-prefixed word independently. In that case, each distinct word in
    a batch is encoded once, and ordinary words take a fast path through `tiktoken`, which applies the same merges
    several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ranks = _byte_ranks(self._tokenizer, tokenizer_json)
        self._merger = ranks and tiktoken.Encoding(
            "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = ranks and np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)]
        )
        reserved_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_ordinary = np.isin(
            np.arange(256), np.setdiff1d(_ORDINARY_BYTES, reserved_bytes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets per text. Null texts produce no tokens."""
        data, offsets = to_utf8_bytes(texts)
        if self._merger:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[spaces] = self._is_ordinary[data[spaces + 1]]
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words = to_binary_array(boundaries, data).dictionary_encode()
            ids = self._encode_words(words.dictionary).take(words.indices)
        else:
            boundaries = offsets
            ids = self._encode_any(to_binary_array(offsets, data))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_bytes(words)
        n_unsupported = row_sums(
            ~self._is_ordinary[data] & (data != ord(" ")) & (data != ord("\n")), offsets
        )
        use_fallback = (
            (n_unsupported > 0)
            | (data[offsets[:-1]] != ord(" "))
            | (np.diff(offsets) > _MAX_ORDINARY_WORD_BYTES)
        )
        fast_ids = self._encode_ordinary(words.filter(~use_fallback))
        fallback_ids = self._encode_any(words.filter(use_fallback))
        indices = (
            np.where(
                use_fallback,
                len(fast_ids) + np.cumsum(use_fallback),
                np.cumsum(~use_fallback),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, fallback_ids]).take(indices)

    def _encode_ordinary(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one `tiktoken` call, then recover the word boundaries from the token lengths."""
        data, offsets = to_utf8_bytes(words)
        ids = self._merger.encode_to_numpy(data.tobytes().decode())
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        ids = [pa.array([], _TOKEN_IDS_TYPE)]
        for rows in text_slices(texts):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(ids)
