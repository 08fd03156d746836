import os
from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    TEXT_SCHEMA,
    Corpus,
    edge_case_tables,
    write_corpus,
)


@pytest.fixture(scope="session")
def sample_corpus() -> Corpus:
    """The provided corpus of 1,000 documents."""
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), realistic=True)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), edge_case_tables(), CLASHING_COLUMNS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def docs(frame) -> Callable[[Sequence[str | None]], DataFrame]:
    """A factory that builds a documents DataFrame from texts, with sequential ids from 0."""
    return lambda texts: frame(list(enumerate(texts)), TEXT_SCHEMA)
