"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCUMENT_SCHEMA

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "group weight version node doc start part first kind label key score Kept n_words copies a.b".split()


@pytest.fixture
def corpus(table: Callable[..., DataFrame]) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory for multi-partition document DataFrames with extra columns that test name collisions."""

    def create_corpus_df(rows: list[tuple]) -> DataFrame:
        return (
            table(rows, DOCUMENT_SCHEMA)
            .coalesce(3)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        )

    return create_corpus_df
