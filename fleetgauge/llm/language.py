"""Language identification for documents that may be multilingual.

Each text is modelled as a sequence of short monolingual segments, scored by their character n-gram likelihoods.
Expectation-maximisation (EM) estimates the text's language proportions, and a language is selected only if it
improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from fleetgauge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from fleetgauge.llm.frames import with_struct_fields
from fleetgauge.llm.text import (
    hash_character_ngrams,
    to_code_points,
    is_letter,
    to_list_array,
    to_struct_array,
    text_slices,
    text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_SEGMENT_CHARACTERS = 32
_UNSEEN_SHARE = 0.01
_MIN_LIKELIHOOD = 1e-30
_TOLERANCE = 1e-3

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of character n-gram hash buckets."""

    languages: list[str]
    log_probabilities: np.ndarray


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets for each n-gram length, and the text offsets. N-grams with no letter map to bucket 0."""
    code_points, offsets = to_code_points(
        texts, " " * (_MAX_NGRAM_LENGTH - 1), lower=True
    )
    ngrams = hash_character_ngrams(
        code_points * is_letter(code_points), _MAX_NGRAM_LENGTH, _BUCKET_BITS
    )
    return [buckets.astype(np.int64) for buckets in ngrams], offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in text_slices(texts):
                for buckets in _hash_ngrams(texts[chunk])[0]:
                    totals[language.as_py()] += np.bincount(
                        buckets, minlength=2**_BUCKET_BITS
                    )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on documents that have a `lang` and a `text`. Supports up to `MAX_LANGUAGES` languages.

    Counts are pre-aggregated per partition, so each task's shuffle output and the model are bounded by
    languages times buckets.
    """
    examples = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["count"].to_numpy()
    probabilities = (1 - _UNSEEN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_SHARE / 2**_BUCKET_BITS
    probabilities[:, 0] = 1
    return LanguageModel(
        languages.to_pylist(), np.log(probabilities).astype(np.float32)
    )


class _Segments:
    """Segments of a batch of texts, with per-language likelihoods relative to each segment's most likely language."""

    def __init__(self, texts: pa.Array, log_probabilities: np.ndarray) -> None:
        ngrams, offsets = _hash_ngrams(texts)
        self.characters = np.diff(offsets)
        self.counts = np.maximum(self.characters // _SEGMENT_CHARACTERS, 1)
        self.offsets = sizes_to_offsets(self.counts)
        starts = (
            np.repeat(offsets[:-1], self.counts)
            + concat_ranges(0, self.counts) * _SEGMENT_CHARACTERS
        )
        sums = [
            np.add.reduceat(sum(table.take(buckets) for buckets in ngrams), starts)
            for table in log_probabilities
        ]
        # Each character appears in n-grams of every length, so rescale to avoid overcounting it.
        log_scores = np.column_stack(sums).astype(np.float64) / _MAX_NGRAM_LENGTH
        self.likelihoods = np.maximum(
            np.exp(log_scores - log_scores.max(axis=1, keepdims=True)), _MIN_LIKELIHOOD
        )

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum-likelihood proportions over its `allowed` languages, and the log-likelihood.

        EM convergence is checked per text, so results do not depend on the other texts in the batch.
        """
        proportions = allowed / allowed.sum(axis=1, keepdims=True)
        active = np.flatnonzero(allowed.sum(axis=1) > 1)
        while len(active):
            counts = self.counts[active]
            joint = self.likelihoods[
                concat_ranges(self.offsets[active], counts)
            ] * np.repeat(proportions[active], counts, 0)
            updated = (
                row_sums(
                    joint / joint.sum(axis=1, keepdims=True), sizes_to_offsets(counts)
                )
                / counts[:, None]
            )
            not_converged = (
                np.abs(updated - proportions[active]).max(axis=1) > _TOLERANCE
            )
            proportions[active] = updated
            active = active[not_converged]
        mixture_likelihoods = np.einsum(
            "sl,sl->s",
            self.likelihoods,
            proportions[offsets_to_row_indices(self.offsets)],
        )
        return proportions, row_sums(np.log(mixture_likelihoods), self.offsets)

    def select(self, penalty: float) -> np.ndarray:
        """Return proportions after greedily adding languages, largest first, while the penalised likelihood rises."""
        n_texts = len(self.counts)
        n_languages = self.likelihoods.shape[1]
        unrestricted, _ = self.fit(np.ones((n_texts, n_languages), bool))
        ranks = np.argsort(np.argsort(-unrestricted, axis=1, kind="stable"), axis=1)
        best_proportions, best_log_likelihood = self.fit(ranks < 1)
        improving = np.ones(n_texts, bool)
        for n_selected in range(2, n_languages + 1):
            proportions, log_likelihood = self.fit(
                ranks < np.where(improving, n_selected, 1)[:, None]
            )
            improving &= log_likelihood - best_log_likelihood > penalty * np.log(
                self.characters
            )
            if not improving.any():
                break
            best_proportions[improving], best_log_likelihood[improving] = (
                proportions[improving],
                log_likelihood[improving],
            )
        return best_proportions


def _predict(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.Array:
    segments = _Segments(texts, log_probabilities)
    labels = pa.array(languages)
    proportions = segments.select(penalty)
    order = np.argsort(-proportions, axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions, order, axis=1)
    log_likelihoods = np.take_along_axis(
        row_sums(np.log(segments.likelihoods), segments.offsets), order, axis=1
    )
    excluded_log_likelihood = np.logaddexp.reduce(
        np.where(sorted_proportions > 0, -np.inf, log_likelihoods), axis=1
    )
    is_selected = sorted_proportions > 0
    mixture = to_struct_array(
        lang=labels.take(order[is_selected]), proportion=sorted_proportions[is_selected]
    )
    return to_struct_array(
        lang_pred=labels.take(order[:, 0]),
        score=sorted_proportions[:, 0]
        * np.exp(-np.logaddexp(0, excluded_log_likelihood - log_likelihoods[:, 0])),
        languages=to_list_array(sizes_to_offsets(is_selected.sum(axis=1)), mixture),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 1.0
) -> DataFrame:
    """Add `languages` (with proportions, in descending order), `lang_pred` (the primary language) and `score`.

    Each additional language must improve the log-likelihood by `penalty` times the log of the text length. The score
    is the primary language's proportion times its probability against the languages that were not selected.

    Each row, including duplicates, is classified independently on its full text, with ties broken by language name.
    Texts that are null or have no letters are `UNDETERMINED`, with no languages and a score of 0, as are all texts if
    the model is empty. Other columns are preserved unless an output has the same name. Empty input gives empty output.
    """
    has_letters = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    undetermined = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    predict = text_udf(
        lambda texts: _predict(texts, languages, broadcast_log_probs.value, penalty),
        _PREDICTION_SCHEMA,
    )
    return with_struct_fields(
        docs, when(has_letters, predict("text")).otherwise(undetermined)
    )
