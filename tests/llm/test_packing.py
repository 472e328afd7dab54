"""Tests for sequence packing, using round trips against the reference tokenizer."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm.packing import assemble_sequences, pack_documents
from fleetgauge.llm.queries import default_tokenizer, sequence_packing
from fleetgauge.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words

TEXT_FRAGMENTS = [*"  \n\t\r \u0085 　 \x1c\0aé1.'<😀", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(vocabulary).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode_text(reference, text) for text in texts
        ]

    assert_matches_reference()


def test_sequences_contain_each_document_once_without_gaps(corpus, tokenizer):
    rng = random.Random(2)
    rows = make_documents(
        [*EDGE_CASE_TEXTS, *(generate_words(rng, size) for size in range(60))]
    )
    rows += [rows[-1], (None, "no id", None, None, None)]
    chunks_df = pack_documents(
        corpus(rows), default_tokenizer(), sequence_length=100, end_id=7
    )
    sequences = (
        assemble_sequences(chunks_df, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    rebuilt_docs = []
    for row in sequences:
        ids, offset = unpack_token_ids(row.ids), 0
        for chunk in row.boundaries:
            if chunk.start == 0:
                rebuilt_docs.append([chunk.doc_id])
            assert (chunk.offset, chunk.start) == (offset, len(rebuilt_docs[-1]) - 1)
            rebuilt_docs[-1] += ids[offset : offset + chunk.length]
            offset += chunk.length
    assert Counter(map(tuple, rebuilt_docs)) == Counter(
        (row[0], *encode_text(tokenizer, row[1]), 7) for row in rows
    )


@pytest.mark.parametrize(
    ("texts", "padded"), [(3, [0, 0, 0, 9, 9, 9, 9, 9]), (4, [0, 0, 0, 0])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(corpus, texts, padded):
    chunks_df = pack_documents(
        corpus(make_documents([""] * texts)).coalesce(1),
        default_tokenizer(),
        sequence_length=8,
    )
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(chunks_df, 8, pad_id=9).collect()
    ] == [padded]


def test_empty_input_returns_no_rows(corpus):
    assert (
        assemble_sequences(pack_documents(corpus([]), default_tokenizer())).collect()
        == []
    )


def test_query_returns_checksum_per_chunk(spark, sample_tables, tokenizer):
    rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*encode_text(tokenizer, row["text"]), 0], "<u4")
        for row in rows
    }
    chunks = sequence_packing(spark, sample_tables).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        assert chunk.offset + chunk.length <= 1024
