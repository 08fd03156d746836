import pytest
from pyspark.sql.functions import spark_partition_id

from carewalk.operators import skew
from carewalk.operators.links import Links
from carewalk.operators.skew import SALT, HotKeys
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan

N_ROWS = 600_000


@pytest.fixture
def lopsided(spark):
    """Return skewed edges: a third are duplicates of one edge and a third have a null source."""
    return spark.range(N_ROWS, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hub' WHEN 1 THEN string(id) END AS src", "'x' AS dst"
    )


@pytest.mark.parametrize("n_rows", [None, N_ROWS])
def test_detects_hot_keys_including_null(lopsided, n_rows):
    assert set(HotKeys.find(lopsided, "src", n_rows=n_rows).salts) == {"hub", None}


def test_salting_splits_duplicate_rows_deterministically(lopsided):
    salted_df = HotKeys({"hub": 4}, 4).salted(lopsided, "src").filter("src = 'hub'")
    first_counts, second_counts = (
        dict(collect_rows(salted_df.groupBy(SALT).count())) for _ in range(2)
    )
    assert first_counts == second_counts
    assert max(first_counts.values()) <= N_ROWS / 3 / 2


def test_hub_edges_are_balanced_across_partitions_without_data_loss(spark, frame):
    edges_df = spark.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id) AS src", "id AS dst"
    )
    with Links(edges_df) as links:
        partition_sizes = [
            size
            for _, size in collect_rows(
                links.edges.groupBy(spark_partition_id()).count()
            )
        ]
        assert max(partition_sizes) < 1.1 * N_ROWS / 4
        assert links.send(frame([[-1], [1]], "src bigint")).count() == N_ROWS / 3 + 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, how):
    keys = ["hot"] * 20 + ["unmatched"] * 10 + [None] * 5 + ["cold", "lonely"]
    skewed_df = frame(
        [(key, index % 7) for index, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, value int"
    )
    joined_df = HotKeys({"hot": 4, "unmatched": 3, None: 2}, 4).join(
        skewed_df, lookup_df, "key", how
    )
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


def test_salted_join_preserves_input_column_named_like_salt_column(frame):
    skewed_df = frame([("hot", "mine")], f"key string, {SALT} string")
    joined_df = HotKeys({"hot": 4}, 4).join(
        skewed_df, frame([("hot", 1)], "key string, n int"), "key"
    )
    assert collect_rows(joined_df) == [("hot", "mine", 1)]


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, as_if_large, size, is_broadcast):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
        joined_df = spark.range(100).join(
            skew.broadcast_if_small(spark.range(size)), "id"
        )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
