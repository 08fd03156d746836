"""Low-dimensional provider embeddings that place referral partners close together.

Each provider starts with a pseudo-random vector derived from its id, which is then averaged with
its neighbours' vectors for a few steps. The result is a random projection of the provider's
multi-hop neighbourhood (Chen et al., CIKM 2019). No in-memory model or random walk sampling is
needed: each step takes at most one join and one aggregation, and the output is deterministic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from carewalk.functions.id_hashes import hash_sums
from carewalk.functions.keys import SHORT_KEY_BYTES, id_of, key_of
from carewalk.operators import edges
from carewalk.operators.links import Links
from carewalk.operators.skew import SALT, HotKeys
from carewalk.scratch import materialize

DEFAULT_STEPS = 2
# Each task aggregates its messages in this many buckets. A bucket must fit in memory.
BUCKETS_PER_PARTITION = 64


def embed_providers(
    referrals: DataFrame, dimensions: int, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Compute a unit-length `embedding` for each provider that has at least one neighbour."""
    if dimensions < 2 or steps < 1:
        raise ValueError("An embedding needs at least two dimensions and one step.")
    dim_cols = [f"x{index}" for index in range(dimensions)]
    if steps == 2 and edges.has_string_ids(referrals):
        vectors = _embed_by_shuffling_ids(referrals, dim_cols)
    else:
        vectors = _embed_by_shuffling_vectors(referrals, dim_cols, steps)
    unit_vectors = _scale_vectors(vectors, dim_cols, "1")
    return unit_vectors.select(
        col("src").alias("provider_id"), array(*dim_cols).alias("embedding")
    )


def _embed_by_shuffling_vectors(
    referrals: DataFrame, dim_cols: list[str], steps: int
) -> DataFrame:
    pairs = materialize(edges.neighbour_pairs(referrals))
    with Links(edges.symmetrize_edges(pairs.rows), n_rows=2 * pairs.count) as links:
        # Initial vectors are derived from ids, so the first step does not shuffle any vectors.
        initial_sums = (
            f"double(hash('{x}', src) + sum(hash('{x}', dst))) AS {x}" for x in dim_cols
        )
        by_provider = links.edges.groupBy("src")
        vectors = materialize(
            by_provider.agg(expr("count(*) + 1 AS size"), *map(expr, initial_sums))
        )
        for _ in range(steps - 1):
            # Down-weight high-degree providers, which say little about any single neighbour.
            scaled = _scale_vectors(vectors.rows, dim_cols, "1 / sqrt(size)")
            neighbourhoods = scaled.union(
                links.send(scaled).select("dst", *dim_cols)
            ).groupBy("src")
            sums = (expr(f"sum({x}) AS {x}") for x in dim_cols)
            vectors = vectors.replace(
                neighbourhoods.agg(expr("count(*) AS size"), *sums)
            )
    pairs.drop()
    return vectors.rows


def _embed_by_shuffling_ids(referrals: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Compute two-step vectors by shuffling ids, which more than halves the shuffle size.

    The first-step vector depends only on the ids of a provider and its neighbours. These are
    usually much smaller than the vector, so they are sent instead and hashed after the shuffle.
    """
    hot_keys = HotKeys.bounded(referrals, *edges.ENDPOINT_COLUMNS)
    links = edges.symmetrize_edges(
        edges.as_edges(edges.drop_self_referrals(referrals)).select("src", "dst")
    )
    keys = [key_of(endpoint).alias(endpoint) for endpoint in ("src", "dst")]
    non_hub_links = (
        links.filter(~hot_keys.holds("src"))
        .select(*keys)
        .repartition(hot_keys.partitions, "src")
    )
    messages = _build_messages(non_hub_links, dim_cols)
    if hot_keys.salts:
        hub_messages = _build_hub_messages(
            materialize(links.filter(hot_keys.holds("src")).distinct()).rows, dim_cols
        )
        messages = messages.unionByName(hub_messages, allowMissingColumns=True)
    salted = hot_keys.salted_by(messages, "dst", "src")
    bucket = pmod(
        xxhash64("dst", SALT), lit(BUCKETS_PER_PARTITION * hot_keys.partitions)
    )
    routing_cols = {
        "portion": bucket,
        "to_hub": hot_keys.holds("dst"),
        "dst": key_of("dst"),
    }
    bucketed = salted.withColumns(routing_cols).select(
        *routing_cols, "members", "vector"
    )
    shuffled = bucketed.repartition(hot_keys.partitions, "portion")
    if not hot_keys.salts:
        return _aggregate_messages(shuffled, dim_cols)

    # The generator blocks predicate pushdown, so the hub and non-hub branches reuse one shuffle.
    shuffled = shuffled.withColumn("to_hub", explode(array("to_hub")))
    partial_sums = _aggregate_messages(shuffled.filter("to_hub"), dim_cols).groupBy(
        "src"
    )
    hub_vectors = partial_sums.agg(*(F.sum(x).alias(x) for x in dim_cols))
    return _aggregate_messages(shuffled.filter("NOT to_hub"), dim_cols).union(
        hub_vectors
    )


def _build_messages(links: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Build a message from each sender to itself and each neighbour, given key-encoded edges.

    A message holds the keys of the neighbourhood's `members`, or the `vector` if that is smaller or
    an id has no short key. Senders must not be hot keys, as their neighbours are collected in one row.
    """
    neighbourhoods = links.groupBy("src").agg(
        array_append(collect_set(id_of("dst")), id_of("src")).alias("ids"),
        expr("max(greatest(length(src), length(dst))) AS longest"),
    )
    should_send_keys = (
        f"longest = {SHORT_KEY_BYTES} AND size(ids) * longest <= {8 * len(dim_cols)}"
    )
    sums = ", ".join(
        f"double(aggregate(ids, 0L, (n, id) -> n + hash('{x}', id)))" for x in dim_cols
    )
    payloads = neighbourhoods.selectExpr(
        "src",
        "ids",
        f"if({should_send_keys}, unhex(array_join(ids, '')), NULL) AS members",
        f"if({should_send_keys}, NULL, array({sums}, size(ids))) AS vector",
    )
    return payloads.selectExpr("src", "explode(ids) AS dst", "members", "vector")


def _build_hub_messages(links: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Build messages for the few hot-key senders.

    Unlike `_build_messages`, this expects deduplicated edges with raw ids, in any partitioning.
    """
    with_self_loops = links.union(links.selectExpr("src", "src AS dst").distinct())
    sums = ", ".join(f"double(sum(hash('{x}', dst)))" for x in dim_cols)
    vectors = with_self_loops.groupBy("src").agg(
        expr(f"array({sums}, count(*)) AS vector")
    )
    return with_self_loops.join(broadcast(vectors), "src").withColumn(
        "src", key_of("src")
    )


def _aggregate_messages(messages: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Decode, scale and sum message vectors per bucket (`portion`) and receiver (output as `src`).

    An input `vector` is unscaled and has its neighbourhood size appended as the last element.
    """
    seeds_df = messages.sparkSession.range(1).select(
        *(F.hash(lit(x)) for x in dim_cols)
    )
    seeds = list(seeds_df.first())

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        batch = bucket.sort_by("dst").combine_chunks().to_batches()[0]
        has_members = np.asarray(batch["members"].is_valid())
        member_keys = batch["members"].drop_null()
        values = np.empty((len(dim_cols) + 1, len(batch)))
        values[:-1, has_members] = hash_sums(seeds, member_keys)
        values[-1, has_members] = (
            pc.binary_length(member_keys).to_numpy() // SHORT_KEY_BYTES
        )
        values[:, ~has_members] = (
            batch["vector"].flatten().to_numpy().reshape(-1, len(values)).T
        )
        vectors, sizes = values[:-1], values[-1]
        vectors /= np.sqrt(sizes) * np.linalg.norm(vectors, axis=0)
        runs = pc.run_end_encode(batch["dst"])
        totals = np.add.reduceat(vectors, np.append(0, runs.run_ends)[:-1], axis=1)
        return pa.table([runs.values, *totals], ["dst", *dim_cols])

    schema = ", ".join(["dst binary", *(f"{x} double" for x in dim_cols)])
    totals = messages.groupBy("portion").applyInArrow(sum_bucket, schema)
    return totals.select(id_of("dst").alias("src"), *dim_cols)


def _scale_vectors(vectors: DataFrame, dim_cols: list[str], length: str) -> DataFrame:
    squared_norm = " + ".join(f"{x} * {x}" for x in dim_cols)
    with_factor = vectors.withColumn("factor", expr(f"{length} / sqrt({squared_norm})"))
    return with_factor.selectExpr("src", *(f"{x} * factor AS {x}" for x in dim_cols))
