"""Tests for recovery from shuffle output lost mid-job, as happens when an executor fails."""

import random
import threading
from contextlib import contextmanager

import pytest

from fleetgauge.llm.near_duplicates import near_duplicate_classes
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.queries import default_tokenizer, planned_mix
from fleetgauge.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_random_words,
    generate_words,
)
from tests.support import collect_sorted_rows

OPERATORS = {
    "near duplicates": near_duplicate_classes,
    "substrings": lambda docs_df: remove_repeated_passages(docs_df).drop(
        "removed_spans"
    ),
    "mixing": planned_mix,
    "packing": lambda docs_df: pack_documents(docs_df, default_tokenizer()),
}


@contextmanager
def losing_shuffles(spark):
    """Repeatedly unregister all shuffle output, at most once per job, and yield the set of affected job IDs."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(active_job_ids)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize("name", OPERATORS)
def test_lost_shuffle_output_does_not_change_results(spark, table, name):
    rng = random.Random(3)
    originals = [generate_words(rng, 120) for _ in range(20)]
    texts = [
        replace_random_words(rng, rng.choice(originals), n % 5) for n in range(150)
    ]
    docs_df = table(make_documents(texts), DOCUMENT_SCHEMA).coalesce(2).repartition(3)
    with losing_shuffles(spark) as affected_job_ids:
        actual = collect_sorted_rows(OPERATORS[name](docs_df))
    assert affected_job_ids
    assert actual == collect_sorted_rows(OPERATORS[name](docs_df))
