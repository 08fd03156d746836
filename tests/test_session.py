import pytest

from carewalk import session
from carewalk.sources import files

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADAPTIVE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def unsized(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    yield spark
    spark.conf.unset(ADAPTIVE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


@pytest.mark.parametrize(
    ("input_bytes", "partitions"), [(0, 8), (2**40, 16_384), (2**47, 100_000)]
)
def test_shuffle_partitions_scale_with_input_size(unsized, input_bytes, partitions):
    session.tune_shuffle_partitions(unsized, input_bytes)
    assert session.shuffle_partitions(unsized) == partitions


@pytest.mark.parametrize("setting", [SHUFFLE_PARTITIONS_KEY, ADAPTIVE_PARTITIONS_KEY])
def test_explicit_partition_count_is_preserved(unsized, setting):
    unsized.conf.set(setting, 300)
    session.tune_shuffle_partitions(unsized, 2**40)
    assert session.shuffle_partitions(unsized) == 300


def test_input_size_supports_directories_and_globs(spark, tmp_path):
    (tmp_path / "a.csv").write_text("123")
    (tmp_path / "b.txt").write_text("12345")
    sizes = [
        files.size(spark, f"{tmp_path}/{name}") for name in ("", "*.csv", "missing")
    ]
    assert sizes == [8, 3, 0]
