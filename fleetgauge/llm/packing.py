"""Pack documents into training sequences by concatenating all token ids and splitting them at a fixed length.

Token ids are stored as binary values of little-endian uint32, the format that trainers memory-map.
"""

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from fleetgauge.llm.frames import materialize
from fleetgauge.llm.text import to_binary_array, text_batches
from fleetgauge.llm.tokens import Encoder

ID_BYTES = 4
_ENCODE_BATCH_BYTES = 8 * 2**20
_TOKENIZED_SCHEMA = (
    "doc_id long, part int, part_offset long, doc_tokens long, ids binary"
)


def _tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """First pass: tokenize each document and record its token offset within its partition."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_broadcast.value)
        batch_offset = 0
        for batch in text_batches(batches, _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "part_offset": batch_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        offsets * ID_BYTES, ids.astype("<u4", copy=False)
                    ).cast(pa.binary()),
                }
            )
            batch_offset += len(ids)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _TOKENIZED_SCHEMA)


def _with_global_offset(tokenized: DataFrame) -> DataFrame:
    """Second pass: add each document's global token offset as `first`. Collects one total per partition."""
    token_counts = dict(tokenized.groupBy("part").sum("doc_tokens").collect())
    partition_ids = sorted(token_counts)
    base_offsets = list(
        accumulate(
            (token_counts[partition_id] for partition_id in partition_ids), initial=0
        )
    )[:-1]
    offset_table = pa.table(
        {
            "part": pa.array(partition_ids, pa.int32()),
            "base": pa.array(base_offsets, pa.int64()),
        }
    )
    joined = tokenized.join(
        broadcast(tokenized.sparkSession.createDataFrame(offset_table)), "part"
    )
    return joined.withColumn("first", col("base") + col("part_offset"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into segments at sequence boundaries.

    Each segment has its document's `doc_id` and `doc_tokens`, its `start` in that document, its `length` and `ids`,
    its `sequence_id` and its `offset` in that sequence. Documents are packed in input order without a shuffle, and
    every sequence but the last is full. Executors do not need access to `tokenizer_file`.

    A null or empty text produces only `end_id`, and invalid UTF-8 bytes become replacement characters. Every row is
    packed, even if its id is null or duplicated, and a long text spans as many sequences as it needs. Other columns
    are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    tokenized = _with_global_offset(
        materialize(_tokenize(docs, tokenizer_file, end_id))
    )
    # Taking the length of `ids` here makes Spark load them once per document instead of once per segment.
    last_token_sql = f"first + octet_length(ids) div {ID_BYTES} - 1"
    sequence_ids = expr(
        f"sequence(first div {sequence_length}, ({last_token_sql}) div {sequence_length})"
    )
    doc_start = col("first")
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    length = (
        least(doc_start + col("doc_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    return tokenized.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        length.alias("length"),
        substring(
            "ids", (segment_start - doc_start) * ID_BYTES + 1, length * ID_BYTES
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `n_tokens` before padding and segment `boundaries`.

    A short sequence is right-padded with `pad_id`, unless its length is a power of two.
    """
    segment = struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded = rpad(
        ids, sequence_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        transform("pieces", lambda boundary: boundary.dropFields("ids")).alias(
            "boundaries"
        ),
    )
