import os
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from carewalk import scratch
from carewalk.session import local_session
from tests.support.datasets import (
    Dataset,
    to_arrow_table,
    make_dirty_tables,
    write_dataset,
)
from tests.support.large_data import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(8, **conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.delete_all_folders(session)


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """The provided dataset at its smallest scale factor."""
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), realistic=True)


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A small dataset with nulls, duplicates, malformed lines and edge-case ids."""
    return write_dataset(tmp_path_factory.mktemp("odd"), make_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Sequence[Sequence], str], DataFrame]:
    """A factory that builds a DataFrame from rows and a schema or table name."""
    return lambda rows, schema: spark.createDataFrame(to_arrow_table(rows, schema))


@pytest.fixture(scope="session")
def graph(frame) -> Callable[[Sequence[Sequence]], DataFrame]:
    """A factory that builds referrals from (follower, target) pairs; "ab" is the edge a -> b."""
    return lambda edges: frame(
        [(target, follower, 1) for follower, target in edges], "referrals"
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small test inputs."""
    with large_data_paths(spark):
        yield


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size limits so a few dozen packed nodes span multiple blocks and link parts."""
    monkeypatch.setattr("carewalk.operators.blocks.MIN_BLOCK_NODES", 18)
    monkeypatch.setattr("carewalk.operators.blocks.PART_LINKS", 70)
