"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Unused columns pass
through regardless of their names, texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fleetgauge.llm.frames import scratch
from fleetgauge.llm.mixing import apply_mix
from fleetgauge.llm.near_duplicates import drop_near_duplicates
from fleetgauge.llm.packing import assemble_sequences, pack_documents
from fleetgauge.llm.queries import SHARDS, default_tokenizer, planned_mix
from fleetgauge.llm.sharding import assign_shards, write_shards
from fleetgauge.llm.substrings import remove_repeated_passages
from fleetgauge.llm.toxicity import fit_toxicity, score_toxicity
from fleetgauge.session import build_session
from fleetgauge.sources.tables import load_table

_USED = ("doc_id", "text", "source", "n_chars")


def _mask_unused_columns(docs: DataFrame) -> DataFrame:
    """Rename unused columns to positional placeholders so that operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _USED else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Restore the original columns of `docs` from a `result` computed on `_mask_unused_columns(docs)`."""
    return result.select(_mask_unused_columns(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours.

    Each row is scored on its text alone; null or empty text is treated as having no toxic terms.
    """
    model = fit_toxicity(docs, load_table(spark, sf_dir, "labels"))
    return _restore_columns(
        docs, score_toxicity(_mask_unused_columns(docs), model).filter("predicted = 0")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates that share 80% of their 5-word shingles.

    Rows with no words or a null id are not clustered and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, dropping documents left with no words.

    Null and empty texts are unchanged. Rows sharing an id are not deduplicated against each other; null ids sort last.
    """
    deduplicated = remove_repeated_passages(_mask_unused_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") == 0, col("n_chars")).otherwise(length("text"))
    return _restore_columns(docs, deduplicated.withColumn("n_chars", n_chars))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, then shuffle the documents.

    Repeated documents keep their id. A null source is treated as its own source; documents with no words are dropped.
    """
    return _restore_columns(docs, apply_mix(planned_mix(_mask_unused_columns(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and split the token ids into chunks that pack into 1,024-token sequences.

    Every row is packed, including duplicates; null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, staging intermediate results as Parquet in the shared folder."""
    *upstream_stages, (_, final_stage_fn) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for _, stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        # Packing materializes its token ids, so its result does not depend on the scratch tables deleted on exit.
        return final_stage_fn(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its sequences as shards of Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--shards", type=int, default=SHARDS, help="default: %(default)s"
    )
    args = parser.parse_args(argv)
    sequences = assemble_sequences(run(build_session(), args.tables))
    write_shards(
        assign_shards(sequences, range(args.shards), key="sequence_id"), args.output
    )


if __name__ == "__main__":
    main()
