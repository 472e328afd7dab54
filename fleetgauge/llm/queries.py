"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). Each query returns a compact per-row summary of counts, flags and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from fleetgauge.llm.language import fit_languages, identify_languages
from fleetgauge.llm.minhash import MinHash
from fleetgauge.llm.mixing import cyclic_weights, plan_mix, with_size_and_quality
from fleetgauge.llm.near_duplicates import near_duplicate_classes
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.quality import fit_quality, score_quality
from fleetgauge.llm.sharding import assign_shards
from fleetgauge.llm.substrings import remove_repeated_passages
from fleetgauge.llm.top_k import quantize, top_k
from fleetgauge.llm.toxicity import fit_toxicity, score_toxicity
from fleetgauge.sources.tables import load_table, repartition_small_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 256


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer, located through the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(load_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        _load_documents(spark, data_dir), min_words=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in 1,024-token sequences, with a checksum of its token ids."""
    segments = pack_documents(
        _load_documents(spark, data_dir), default_tokenizer(), sequence_length=1024
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot, shard and text size in bytes."""
    sharded = assign_shards(load_table(spark, data_dir, "documents"), range(SHARDS))
    return sharded.select(
        "doc_id",
        "slot",
        "shard",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, quality score and filter flags."""
    docs = _load_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality(docs, load_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, by inner product after quantisation."""
    vectors = quantize(load_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(
        vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=20,
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS "rank", vec_id, score
FROM scores QUALIFY "rank" <= 20"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, linking documents that share at least 85% of their 3-word shingles."""
    return near_duplicate_classes(
        _load_documents(spark, data_dir), MinHash(shingle_words=3, min_percent=85)
    )


def planned_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus word count, weighted by `SOURCE_WEIGHTS` and capped at two epochs."""
    return plan_mix(
        with_size_and_quality(docs),
        cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_ratio=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix takes from each document, with its source's size and target."""
    mix_plan = planned_mix(_load_documents(spark, data_dir))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and nearest example. A third of the labels are `held_out` for evaluation."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, load_table(spark, data_dir, "labels").filter(~held_out)),
    )
    nearest = get("evidence.doc_id", 0).alias("nearest_example")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", nearest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language. A fifth of the documents are `held_out` for evaluation."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    language_set = array_join("languages.lang", ",").alias("language_set")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", language_set
    )
