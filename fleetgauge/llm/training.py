"""Shared classifier training utilities: bounded sampling of labelled texts and calibration of raw scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from fleetgauge.llm.minhash import MinHash
from fleetgauge.llm.text import text_udf


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    shingle_sets = MinHash().shingle_sets(texts)
    return pa.array(
        np.array([shingles[:1].sum() for shingles in shingle_sets]).view(np.int64)
    )


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the smallest `doc_id` hashes.

    A plain limit would send `size` rows from every partition to a single task. Hashes are uniformly distributed, so
    prefiltering to about twice that many rows in total gives the same sample.
    """
    id_hash = xxhash64("doc_id")
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` rows of `doc_id`, `text` and `label` by a hash of the ID.

    Labels other than 0 and 1 are ignored, as are null IDs and texts. An ID with both labels is labelled 1, and an ID
    with several texts uses the lexicographically smallest. Texts with the same label and minimum shingle hash are
    deduplicated, so that copies of one text do not count as independent examples.
    """
    label = col(label_column).try_cast("double")
    labels_by_id = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    sampled = _sample_by_hash(
        labels_by_id.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(broadcast(sampled), "doc_id")
    )
    hashed = examples.withColumn("kind", text_udf(_min_shingle_hashes, "long")("text"))
    first_example = F.min(struct(col("doc_id").cast("long").alias("doc_id"), "text"))
    deduplicated = (
        hashed.groupBy("kind", "label")
        .agg(first_example.alias("first"))
        .select("first.*", "label")
    )
    return deduplicated.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label")
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from raw scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration to held-out scores using damped Newton steps.

        Labels are smoothed with one pseudo-count per class, so the parameters are finite for any data.
        With no examples, every probability is 0.5.
        """
        n_positive = labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        features = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            return float(
                np.sum(
                    np.logaddexp(0, features @ params) - targets * (features @ params)
                )
            )

        params = np.zeros(2)
        while True:
            probabilities = cls(*params)(scores)
            hessian = (features.T * (probabilities * (1 - probabilities))) @ features
            step = np.linalg.pinv(hessian) @ features.T @ (targets - probabilities)
            next_params = min(
                (params + step / 2**halvings for halvings in range(8)), key=loss
            )
            if loss(params) - loss(next_params) < 1e-9:
                return cls(*map(float, params))
            params = next_params
