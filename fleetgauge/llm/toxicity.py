"""A k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

With a full vocabulary, the nearest neighbours are texts on the same topic, whether toxic or not. The vocabulary is
therefore restricted to terms associated with the toxic label. A term is a run of letters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fleetgauge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    value_counts,
)
from fleetgauge.llm.block_max import BlockMaxIndex, SparseRows
from fleetgauge.llm.frames import scratch, with_struct_fields
from fleetgauge.llm.text import (
    Words,
    is_letter,
    to_list_array,
    to_struct_array,
    text_batches,
    text_udf,
)
from fleetgauge.llm.training import Calibration, labelled_examples

# A neighbour's vote is weighted by cosine / (distance + offset). The total weight includes one abstain vote.
_DISTANCE_OFFSET = 0.5
_ABSTAIN_VOTE = 0.5
# Approximate number of chance vocabulary matches in a non-toxic text, per square root of its word count.
_EXPECTED_FALSE_POSITIVES = 0.1
_QUERY_BATCH_SIZE = 1024
_COUNT_BATCH_BYTES = 8 * 2**20

_COUNTS_SCHEMA = "struct<words: long, terms: array<int>, counts: array<int>>"
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, similarity: double, label: int>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity model hyperparameters. `max_examples` and `max_terms` bound the size of the broadcast model.

    A term enters the vocabulary if most examples containing it are toxic and its log-likelihood ratio against the
    base rate exceeds `min_evidence` nats.
    """

    max_examples: int = 20_000
    max_terms: int = 2_048
    min_evidence: float = 8.0
    neighbours: int = 25


def _count_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's term frequencies over a sorted `vocabulary` of hashes, and its word count."""
    words = Words(texts, lower_ascii=True, inside=is_letter)
    hashes = words.hashes()
    prefilter = np.bincount(vocabulary.astype(np.uint16), minlength=2**16) > 0
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    terms = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    rows = np.searchsorted(words.offsets, candidates, "right") - 1
    keys, counts = value_counts(
        (rows << 32 | terms)[vocabulary[terms] == hashes[candidates]]
    )
    return (
        SparseRows(
            np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
            keys & 2**32 - 1,
            counts,
        ),
        words.counts,
    )


def _to_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    return replace(
        counts,
        weights=weights
        / np.sqrt(row_sums(weights**2, counts.offsets))[
            offsets_to_row_indices(counts.offsets)
        ],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of training examples with their `doc_ids` and `labels`, and a vote-to-probability calibration."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration = Calibration(0.0, 0.0)

    def nearest(self, counts: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        return self.index.search(_to_tfidf_vectors(counts, self.idf), k)

    def vote(
        self,
        counts: SparseRows,
        word_counts: np.ndarray,
        rows: np.ndarray,
        cosines: np.ndarray,
    ) -> np.ndarray:
        """Return the toxic neighbours' share of the weighted vote.

        Cosine similarity cannot distinguish one incidental match from many, so the share is discounted when the
        number of matches could be due to chance.
        """
        weights = cosines / (1 - cosines + _DISTANCE_OFFSET)
        toxic_share = (weights * np.append(self.labels, 0)[rows]).sum(axis=1) / (
            weights.sum(axis=1) + _ABSTAIN_VOTE
        )
        hits = row_sums(counts.weights, counts.offsets)
        return (
            toxic_share
            * hits
            / (hits + _EXPECTED_FALSE_POSITIVES * np.sqrt(np.maximum(word_counts, 1)))
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        counts, word_counts = _count_terms(texts, self.vocabulary)
        rows, cosines = self.nearest(counts, self.neighbours)
        matched = rows[rows >= 0]
        evidence = to_struct_array(
            doc_id=self.doc_ids[matched],
            similarity=cosines[rows >= 0],
            label=self.labels[matched],
        )
        return to_struct_array(
            score=self.calibration(self.vote(counts, word_counts, rows, cosines)),
            evidence=to_list_array(sizes_to_offsets((rows >= 0).sum(axis=1)), evidence),
        )


def _count_labels_by_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per batch, the `examples` that contain each term and how many of them are `toxic`."""
    for batch in text_batches(batches, _COUNT_BATCH_BYTES):
        words = Words(batch["text"], lower_ascii=True, inside=is_letter)
        encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
        keys, _ = value_counts(
            offsets_to_row_indices(words.offsets) << 32 | encoded.indices.to_numpy()
        )
        terms = keys & 2**32 - 1
        is_toxic = batch["label"].to_numpy()[keys >> 32] == 1
        n_toxic = np.bincount(terms[is_toxic], minlength=len(encoded.dictionary))
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "examples": np.bincount(terms),
                "toxic": n_toxic,
            }
        )


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_examples: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's toxic rate against the base rate.

    The result is 0 unless the term's rate exceeds both 0.5 and the base rate.
    """
    rate = np.clip(n_toxic / np.maximum(n_examples, 1), 1e-12, 1 - 1e-12)
    ratio = n_toxic * np.log(rate / base_rate) + (n_examples - n_toxic) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return np.where(rate > max(0.5, base_rate), ratio, 0.0)


def _select_discriminative_terms(
    examples: DataFrame, base_rate: float, settings: ToxicitySettings
) -> list[np.ndarray]:
    """Return the sorted hashes of the selected terms, with the toxic and total example counts for each."""
    partial_counts = examples.mapInArrow(
        _count_labels_by_term, "term long, examples long, toxic long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples")
    )
    excess_toxic = col("toxic") - col("examples") * max(0.5, base_rate)
    top_terms = (
        totals.filter(excess_toxic > 0)
        .orderBy(excess_toxic.desc(), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    terms, n_toxic, n_examples = (column.to_numpy() for column in top_terms.columns)
    order = np.argsort(terms.view(np.uint64))
    selected = order[
        _log_likelihood_ratio(n_toxic, n_examples, base_rate)[order]
        > settings.min_evidence
    ]
    return [terms.view(np.uint64)[selected], n_toxic[selected], n_examples[selected]]


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    doc_count_index = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(doc_count_index + 1, np.int64)
        for batch in text_batches(batches):
            totals += np.bincount(
                _count_terms(batch["text"], vocabulary)[0].terms, minlength=len(totals)
            )
            totals[doc_count_index] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    frequencies = np.zeros(doc_count_index + 1)
    partial_counts = docs.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    for term, n_docs in partial_counts.groupBy("term").sum("documents").collect():
        frequencies[term] = n_docs
    return 1 + np.log(
        (1 + frequencies[doc_count_index]) / (1 + frequencies[:doc_count_index])
    )


def _count_example_terms(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    def count_batch_terms(texts: pa.Array) -> pa.Array:
        term_counts, word_counts = _count_terms(texts, vocabulary)
        terms, counts = (
            to_list_array(term_counts.offsets, values.astype(np.int32))
            for values in (term_counts.terms, term_counts.weights)
        )
        return to_struct_array(words=word_counts, terms=terms, counts=counts)

    return (
        with_struct_fields(
            examples, text_udf(count_batch_terms, _COUNTS_SCHEMA)("text")
        )
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )


def _to_sparse_counts(examples: pa.Table) -> SparseRows:
    terms = examples["terms"].combine_chunks()
    counts = examples["counts"].combine_chunks()
    offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    return SparseRows(
        offsets,
        terms.flatten().to_numpy().astype(np.int64),
        counts.flatten().to_numpy(),
    )


def _leave_one_out_votes(
    model: ToxicityModel, examples: pa.Table, is_robust: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each example's leave-one-out vote, excluding self-matches and terms selected only because of it."""
    for start in range(0, len(examples), _QUERY_BATCH_SIZE):
        batch = examples[start : start + _QUERY_BATCH_SIZE]
        counts = _to_sparse_counts(batch)
        mask = is_robust[counts.terms] | (
            batch["label"].to_numpy()[offsets_to_row_indices(counts.offsets)] == 0
        )
        counts = SparseRows(
            sizes_to_offsets(row_sums(mask, counts.offsets)),
            counts.terms[mask],
            counts.weights[mask],
        )
        rows, cosines = model.nearest(counts, model.neighbours + 1)
        is_not_self = rows != start + np.arange(len(batch))[:, None]
        is_neighbour = is_not_self & (is_not_self.cumsum(axis=1) <= model.neighbours)
        yield model.vote(
            counts, batch["words"].to_numpy(), rows, cosines * is_neighbour
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of the documents whose `toxic` value in `labels` is 0 or 1.

    Document frequencies are computed over all of `docs`. If no term is discriminative, every text scores roughly
    the toxic base rate of the examples, or 0.5 if there are no examples.
    """
    with scratch(docs.sparkSession) as stage:
        examples = stage(
            labelled_examples(docs, labels, "toxic", settings.max_examples)
        )
        base_rate = examples.agg(
            (count_if(col("label") == 1) + 1) / (count("*") + 2)
        ).first()[0]
        vocabulary, n_toxic, n_examples = _select_discriminative_terms(
            examples, base_rate, settings
        )
        term_counts = _count_example_terms(examples, vocabulary)
    idf = _compute_idf(docs, vocabulary)
    index = BlockMaxIndex(
        _to_tfidf_vectors(_to_sparse_counts(term_counts), idf), len(vocabulary)
    )
    doc_ids = term_counts["doc_id"].to_numpy()
    example_labels = term_counts["label"].to_numpy()
    model = ToxicityModel(
        vocabulary, idf, index, doc_ids, example_labels, settings.neighbours
    )
    is_robust = (
        _log_likelihood_ratio(n_toxic - 1, n_examples - 1, base_rate)
        > settings.min_evidence
    )
    votes = np.concatenate([[], *_leave_one_out_votes(model, term_counts, is_robust)])
    return replace(model, calibration=Calibration.fit(votes, example_labels))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add the columns `score` (toxicity probability), `predicted` (1 if `score >= threshold`, else 0) and `evidence`.

    `evidence` lists the neighbours that voted, nearest first, with ties broken by ascending ID. Every row, including
    duplicates, is scored independently on its full text, without a shuffle. Null or empty texts score the same as
    any text with no vocabulary terms. Other columns pass through unless an output column has the same name. Empty
    input gives an empty result.
    """
    scored = with_struct_fields(docs, text_udf(model.judge, _PREDICTION_SCHEMA)("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
