import pytest
from pyspark.sql import functions as F

from carewalk.operators.links import Links
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def edges(spark):
    """Return skewed edges: half are duplicates of one edge, whose source has many other edges."""
    return spark.range(0, 1000, 1, 5).selectExpr(
        "if(id < 800, 0, id) AS src", "if(id < 500, 1, id) AS dst", "1L AS weight"
    )


def test_links_with_identical_edges_do_not_share_a_cache(edges):
    with Links(edges, n_rows=1000) as first:
        with Links(edges, n_rows=1000):
            pass
        assert first.edges.storageLevel.useMemory
    assert not first.edges.storageLevel.useMemory


def test_heavily_duplicated_edge_is_aggregated_into_one_link(edges, as_if_large):
    with Links(edges, add_up="weight") as links:
        assert collect_rows(links.edges.filter("dst = 1")) == [(0, 1, 500)]
        assert collect_rows(links.edges.agg(F.sum("weight"))) == [(1000,)]


def test_lost_partitions_are_recomputed_with_the_same_salts(
    spark, frame, edges, as_if_large
):
    senders = frame([[0], [900]], "src bigint")
    with Links(edges, add_up="weight") as links:
        expected = collect_rows(links.send(senders))
        # Simulate executor loss by dropping both the cached blocks and the shuffle outputs.
        java_context = spark.sparkContext._jsc
        for cached_rdd in java_context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(links.send(senders), expected)
