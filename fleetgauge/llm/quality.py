"""Quality filtering: fixed rules on word statistics, and a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from fleetgauge.llm.arrays import (
    coverage_mask,
    splitmix64,
    offsets_to_row_indices,
    row_sums,
    span_hashes,
    value_counts,
    window_hashes,
)
from fleetgauge.llm.frames import scratch, with_struct_fields
from fleetgauge.llm.text import (
    Words,
    hash_character_ngrams,
    to_code_points,
    is_not_space,
    to_list_array,
    to_struct_array,
    text_udf,
)
from fleetgauge.llm.training import Calibration, labelled_examples

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_WORD_GRAMS, _CHARACTER_GRAMS = 2, 3
_BUCKET_BITS = 14
_NUM_FEATURES = (_WORD_GRAMS + _CHARACTER_GRAMS) << _BUCKET_BITS
_CALIBRATION_FOLDS = 5
_EXAMPLES_PER_TASK = 1000

_SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality double"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_quality: float = 0.5


def _find_equal_hash_pairs(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain equal hashes within each row. A group of n equal hashes gives n - 1 pairs."""
    keys = hashes + splitmix64(rows.view(np.uint64))
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, newlines)))
    starts = newlines[nonblank_lines] + 1
    ends = newlines[nonblank_lines + 1]
    rows = np.searchsorted(words.byte_offsets, starts, "right") - 1
    duplicates, _ = _find_equal_hash_pairs(span_hashes(words.data, starts, ends), rows)
    return np.bincount(rows[duplicates], minlength=len(words.counts))


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    windows, offsets = words.windows(REPEAT_WINDOW)
    pairs = _find_equal_hash_pairs(
        window_hashes(hashes, REPEAT_WINDOW)[windows], offsets_to_row_indices(offsets)
    )
    starts = windows[np.concatenate(pairs)]
    return row_sums(
        coverage_mask(starts, starts + REPEAT_WINDOW, len(words)), words.offsets
    )


def _word_statistics(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    is_char_start = words.data & 0xC0 != 0x80
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            is_char_start & is_not_space(words.data), words.byte_offsets
        ),
        "n_symbols": row_sums(is_symbol, words.byte_offsets),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words, hashes),
    }


def _hash_ngrams(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all occurrences and their row offsets for each n-gram type."""
    for ngram_size in range(1, _WORD_GRAMS + 1):
        windows, offsets = words.windows(ngram_size)
        yield (window_hashes(hashes, ngram_size)[windows] >> 64 - _BUCKET_BITS).astype(
            np.uint32
        ), offsets
    code_points, offsets = to_code_points(texts, " " * (_CHARACTER_GRAMS - 1))
    for buckets in hash_character_ngrams(code_points, _CHARACTER_GRAMS, _BUCKET_BITS):
        yield buckets, offsets


def _extract_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, feature indices and values for each n-gram type.

    A value is the square root of a bucket's relative frequency, so each type has unit L2 norm at any text length.
    """
    for ngram_type, (buckets, offsets) in enumerate(_hash_ngrams(texts, words, hashes)):
        packed_keys, counts = value_counts(
            offsets_to_row_indices(offsets, np.uint32) << _BUCKET_BITS | buckets
        )
        rows = (packed_keys >> _BUCKET_BITS).astype(np.int64)
        features = packed_keys & 2**_BUCKET_BITS - 1
        yield rows, features + (ngram_type << _BUCKET_BITS), np.sqrt(
            counts / np.diff(offsets)[rows]
        )


def _feature_vectors(texts: pa.Array) -> pa.Array:
    """Return the features of each text as an MLlib sparse vector."""
    words = Words(texts)
    rows, features, values = map(
        np.concatenate, zip(*_extract_features(texts, words, words.hashes()))
    )
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return to_struct_array(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), _NUM_FEATURES, np.int32),
        indices=to_list_array(offsets, features[order].astype(np.int32)),
        values=to_list_array(offsets, values[order]),
    )


def _compute_margins(
    texts: pa.Array, words: Words, hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    feature_blocks = _extract_features(texts, words, hashes)
    return sum(
        np.bincount(rows, weights[features] * values, len(texts))
        for rows, features, values in feature_blocks
    )


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size n-gram weight vector and the calibration that maps a margin to the probability of high quality."""

    weights: np.ndarray
    calibration: Calibration


def _fit_weights(examples: DataFrame, penalty: float, iterations: int) -> np.ndarray:
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.zeros(_NUM_FEATURES)
    num_examples = sum(class_counts.values())
    vectors = examples.repartition(num_examples // _EXAMPLES_PER_TASK + 1).select(
        "label", text_udf(_feature_vectors, VectorUDT())("text").alias("features")
    )
    estimator = LogisticRegression(
        regParam=penalty / num_examples,
        standardization=False,
        maxIter=iterations,
        tol=1e-4,
    )
    return estimator.fit(vectors).coefficients.toArray()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    penalty: float = 0.1,
    iterations: int = 40,
) -> QualityModel:
    """Train a quality model on at most `max_examples` documents whose `quality` in `labels` is 0 or 1.

    MLlib fits the weights on 80% of the examples, with an L2 `penalty` and at most `iterations` steps of L-BFGS.
    The other 20% are held out for calibration. If either class is missing, every text gets the same probability,
    which is 0.5 if there are no examples at all.
    """
    with scratch(docs.sparkSession) as stage:
        examples = stage(labelled_examples(docs, labels, "quality", max_examples))
        in_calibration_fold = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
        weights = _fit_weights(
            examples.filter(~in_calibration_fold), penalty, iterations
        )

        def predict_margins(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            return pa.array(_compute_margins(texts, words, words.hashes(), weights))

        scored = (
            examples.filter(in_calibration_fold)
            .select(text_udf(predict_margins, "double")("text"), "label")
            .toArrow()
        )
    return QualityModel(
        weights, Calibration.fit(*(column.to_numpy() for column in scored.columns))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add word statistics, the model's `quality` score from 0 to 1, and filter flags in one pass without a shuffle.

    Texts are split into words on ASCII whitespace. `n_words` counts words and `word_chars` their code points;
    `n_symbols` counts `SYMBOLS`; `n_dup_lines` counts non-blank lines that duplicate an earlier line; and
    `n_repeat_words` counts words covered by n-grams of `REPEAT_WINDOW` words that occur more than once in the text.
    `base_failed` flags texts that are too short or too repetitive, and `kept` flags those that pass both rules and
    reach `min_quality`.

    Each row, including duplicates, is scored independently on its full text. A null or empty text has counts of 0,
    so it is too short. Other columns pass through unless an output column has the same name, and empty input gives
    empty output.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    calibration = model.calibration

    def compute_signals(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        hashes = words.hashes()
        quality = calibration(_compute_margins(texts, words, hashes, weights.value))
        return to_struct_array(**_word_statistics(words, hashes), quality=quality)

    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    fails_rules = (col("n_words") < thresholds.min_words) | is_repetitive
    filter_flags = {
        "base_failed": fails_rules,
        "kept": ~fails_rules & (col("quality") >= thresholds.min_quality),
    }
    return with_struct_fields(
        docs, text_udf(compute_signals, _SIGNALS_SCHEMA)("text")
    ).withColumns(filter_flags)
