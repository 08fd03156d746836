"""Compare embeddings computed by shuffling ids and by shuffling vectors. All ids are synthetic."""

from contextlib import nullcontext

import pyarrow as pa
import pytest

from carewalk.functions.id_hashes import hash_sums
from carewalk.models import embeddings
from tests.support.compare import collect_rows
from tests.support.large_data import large_data_paths

DIMENSION_COLUMNS = [f"x{index}" for index in range(12)]
IDS = [f"{number * 123_456_789:010d}" for number in range(60)]
EDGES = [
    *zip(IDS, IDS[1:]),
    *zip(IDS[2:], IDS),
    *[(src, IDS[0]) for src in IDS[:40]] * 3,
    *((IDS[1], dst) for dst in IDS[30:52]),
    *[(IDS[5], f" {IDS[5]}"), ("", IDS[6]), "éa", (None, IDS[7]), (IDS[8], None), "zz"],
]


@pytest.mark.parametrize("large", [False, True])
def test_shuffling_ids_matches_shuffling_vectors(spark, graph, monkeypatch, large):
    vectors_df = embeddings._embed_by_shuffling_vectors(
        graph(EDGES), DIMENSION_COLUMNS, 2
    )
    expected = {
        key: values
        for key, *values in collect_rows(
            embeddings._scale_vectors(vectors_df, DIMENSION_COLUMNS, "1")
        )
    }
    monkeypatch.delattr(embeddings, "Links")
    with large_data_paths(spark) if large else nullcontext():
        actual = collect_rows(
            embeddings.embed_providers(graph(EDGES), len(DIMENSION_COLUMNS))
        )
    assert sorted(key for key, _ in actual) == sorted(expected)
    assert all(
        list(vector) == pytest.approx(expected[key], abs=1e-12)
        for key, vector in actual
    )


def test_hash_sums_match_spark_sql_hash(spark):
    ids_df = spark.range(3000).selectExpr("lpad(string(id * 3333331), 10, '0') AS id")
    seeds, keys, hashes = zip(
        *ids_df.selectExpr("hash('x')", "unhex(id)", "hash('x', id)").collect()
    )
    repeated_keys = pa.array([bytes(key) * 2 for key in keys])
    assert hash_sums(seeds[:1], repeated_keys).tolist() == [
        [2 * value for value in hashes]
    ]
