"""Tests for exact and near deduplication, covering ties, repeated rows and skewed groups."""

import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, lower, spark_partition_id, trim, xxhash64

from carewalk.llm import exact_dedup, hamming
from carewalk.llm.exact_dedup import drop_copies, find_exact_duplicates
from carewalk.llm.simhash import (
    add_fingerprints,
    drop_near_copies,
    find_near_duplicates,
)
from tests.llm import brute_force as brute
from tests.llm.corpora import TEXT_SCHEMA, random_text
from tests.support.brute_force import components
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def small_batches(spark):
    """Force small inputs into multiple range partitions, each with multiple Arrow batches."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(frame):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (None, " ab"),
        (4, "Ab"),
        (6, ""),
        (5, None),
    ]
    duplicates_df = find_exact_duplicates(frame(rows, TEXT_SCHEMA)).drop("text_sha256")
    expected = [(n, 2, 4, n == 2) for n in (1, 2, 3, None)]
    assert_same_rows(
        duplicates_df, [*expected, (4, 4, 1, True), (5, 5, 2, True), (6, 5, 2, False)]
    )


def test_normaliser_and_keep_preference_are_configurable(frame):
    input_df = frame([("b", "x  "), ("a", "X"), ("c", "y")], "url string, body string")
    duplicates_df = find_exact_duplicates(
        input_df, lambda text: lower(trim(text)), False, "url", "body"
    )
    assert_same_rows(duplicates_df.select("url", "keep_id"), ["aa", "ba", "cc"])


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["good hash", "colliding hash"]
)
def test_finds_duplicates_across_batches_and_partitions(
    docs, small_batches, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_stand_in", lambda content: xxhash64(content) % 2
        )
    rng = random.Random(1)
    texts = ["-" * 40 + str(max(0, rng.randrange(-30, 60))) for _ in range(300)]
    expected = [
        (
            n,
            texts.index(text),
            texts.count(text),
            n == texts.index(text),
            brute.sha256(text),
        )
        for n, text in enumerate(texts)
    ]
    assert_same_rows(find_exact_duplicates(docs(texts)), expected)


def test_skewed_group_is_balanced_across_range_partitions(spark, small_batches):
    skewed_df = spark.range(4000).selectExpr(
        "id", "0 AS preference", "binary('same') AS content"
    )
    sizes_df = (
        exact_dedup._sort_by_content(skewed_df).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(sizes_df)) < 1400


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_dedup_keeps_one_row_per_group_and_preserves_columns(frame, drop):
    a, b, c, d = (random_text(seed, 40) for seed in range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (None, b),
        (None, c),
        (None, c),
        (3, d),
        (4, None),
    ]
    conflicting_cols = dict.fromkeys(
        ["kept", "keep_id", "id", "fingerprint", "content"], lit("mine")
    )
    input_df = frame([*rows, (5, "")], TEXT_SCHEMA).withColumns(conflicting_cols)
    deduped_df = drop(input_df)
    expected = [(1, a), (2, b), (None, c), (3, d), (4, None)]
    assert deduped_df.columns == input_df.columns
    assert_same_rows(deduped_df, [(*row, *["mine"] * 5) for row in expected])


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprints_match_brute_force_for_custom_shingle_sizes(docs, size):
    texts = [None, "One", "a B", random_text(1, 5), random_text(2, 200)]
    result_df = add_fingerprints(docs(texts), size).select("fingerprint")
    assert [n % 2**64 for (n,) in collect_rows(result_df)] == [
        brute.fingerprint(t, size) for t in texts
    ]


def test_near_duplicate_clusters_only_with_its_original(docs):
    texts = [
        random_text(1, 3000),
        random_text(2, 3000),
        random_text(1, 3000).upper() + " more",
    ]
    result_df = find_near_duplicates(docs(texts)).drop("fingerprint")
    assert_same_rows(result_df, [(0, 0), (1, 1), (2, 0)])


def test_near_dedup_retains_only_the_two_result_checkpoints(spark, docs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    assert (
        find_near_duplicates(docs([random_text(1, 3000), random_text(1, 3001)])).count()
        == 2
    )
    assert len(set(checkpoint_dir.glob("*/*")) - existing_checkpoints) == 2


def clustered_fingerprints(max_distance):
    """Generate fingerprints by random walks flipping `max_distance` or one more bits per step.

    Some walks are restricted to a narrow bit range.
    """
    rng = random.Random(max_distance)
    values = {0, 2**63, 2**64 - 1}
    for bit_range in [range(64)] * 6 + [range(12), range(26, 38), range(44, 64)]:
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit
                for bit in rng.sample(bit_range, max_distance + rng.randrange(2))
            )
            values.add(value)
    return [value - 2**63 for value in values]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 2048), (1, 1), (3, 2048), (3, 6), (5, 12)]
)
def test_spanning_edge_components_match_brute_force(
    frame, monkeypatch, max_distance, max_bucket
):
    monkeypatch.setattr(hamming, "MAX_BUCKET", max_bucket)
    values = clustered_fingerprints(max_distance)
    fingerprints_df = frame([*zip(values)], "fingerprint bigint")
    edges = collect_rows(hamming.find_spanning_edges(fingerprints_df, max_distance))
    actual = {
        value: component_id
        for value, component_id, _ in components([*edges, *zip(values, values)])
    }
    assert actual == brute.hamming_clusters(values, max_distance)


def test_dense_cluster_is_not_expanded_to_all_pairs(spark):
    fingerprints_df = spark.range(512).toDF("fingerprint")
    n_close_pairs = sum(
        (a ^ b).bit_count() <= 3 for a, b in itertools.combinations(range(512), 2)
    )
    assert (
        511
        <= hamming.find_spanning_edges(fingerprints_df, 3).count()
        < n_close_pairs / 10
    )
