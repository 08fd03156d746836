"""Expected results for each named query: reference SQL, a brute-force result or a quality bound."""

import importlib
import itertools
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from carewalk.queries import shared_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows


def _make_equality_check(reference_fn, *args):
    return lambda rows, dataset: assert_same_rows(
        rows, reference_fn(dataset.edges(), *args)
    )


def _index_by_id(rows: list[tuple], expected_ids) -> dict:
    """Assert exactly one row per expected id, then map each id to its remaining columns."""
    assert Counter(row[0] for row in rows) == Counter(set(expected_ids))
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}


def _make_random_walk_check(tolerance: float):
    def check(rows, dataset):
        exact = brute_force.walk_probabilities(dataset.edges())
        ranks = _index_by_id(rows, exact)
        assert (
            max((abs(ranks[node] / exact[node] - 1) for node in exact), default=0)
            <= tolerance
        )
        assert sum(ranks.values()) == pytest.approx(sum(exact.values()), abs=1e-9)

    return check


def assert_approximate_walk_ranks(rows: list[tuple], edges: list[tuple]) -> None:
    """Assert that ranks sum to 1, the L1 error is at most 0.1 and the top 100 are within 30%."""
    exact = brute_force.walk_probabilities(edges)
    ranks = _index_by_id(rows, exact)
    top_nodes = sorted(exact, key=exact.get)[-100:]
    assert sum(ranks.values()) == pytest.approx(sum(exact.values()), abs=1e-9)
    assert sum(abs(ranks[node] - exact[node]) for node in exact) <= 0.1
    assert all(abs(ranks[node] / exact[node] - 1) <= 0.3 for node in top_nodes)


def _check_brokers(rows, dataset):
    exact = brute_force.betweenness(dataset.edges())
    estimates = _index_by_id(rows, exact)
    total = sum(exact.values())
    assert estimates == pytest.approx(exact, abs=0.02, rel=0.2)
    assert sum(estimates.values()) == pytest.approx(total, rel=0.1)
    assert sum(abs(estimates[node] - exact[node]) for node in exact) <= 0.55 * total


def _check_exposure(rows, dataset):
    contacts = dataset.rows(
        f"""WITH {shared_sql.REFERRAL_LINES} SELECT referred_at, follower_id, user_id
            FROM complete_lines WHERE referred_at IS NOT NULL"""
    )
    assert_same_rows(rows, brute_force.exposure(contacts))


def _fraction_within_tolerance(
    estimates: dict, exact: dict, abs_tol: int, rel_tol: float
) -> float:
    is_close = [
        abs(estimates[key] - n) <= max(abs_tol, rel_tol * n) for key, n in exact.items()
    ]
    return np.mean(is_close) if is_close else 1.0


def _check_distinct_referrers(rows, dataset):
    edges = dataset.edges()
    exact = {
        node: len(referrers - {None})
        for node, referrers in brute_force.build_predecessors(edges).items()
    }
    exact[None] = len({follower for follower, _ in edges} - {None})
    estimates = _index_by_id(rows, exact)
    assert _fraction_within_tolerance(estimates, exact, 2, 0.05) >= 0.99
    assert _fraction_within_tolerance(estimates, exact, 5, 0.15) == 1


def _check_two_hop_reach(rows, dataset):
    exact = brute_force.two_hop_reach(dataset.edges())
    estimates = _index_by_id(rows, exact)
    assert _fraction_within_tolerance(estimates, exact, 2, 0.1) >= 0.95
    assert _fraction_within_tolerance(estimates, exact, 5, 0.3) == 1


def _check_frequent_targets(rows, dataset):
    exact = Counter(target for _, target in dataset.edges() if target is not None)
    estimates = _index_by_id(rows, dict(rows))
    total = exact.total()
    assert {node for node, n in exact.items() if 1000 * n >= total} <= set(estimates)
    for node, estimate in estimates.items():
        assert abs(estimate - exact[node]) <= total / 2000 <= exact[node]


def _check_quantiles(rows, dataset):
    ranks_by_group = defaultdict(list)
    for rank, state in dataset.rows(
        """SELECT pagerank, (SELECT min(replace(f32, '"', '')) FROM providers
                             WHERE replace(npi_code, '"', '') = user_id
                             AND regexp_full_match(replace(f32, '"', ''), '[A-Z][A-Z]'))
           FROM saved_ranks WHERE pagerank IS NOT NULL ORDER BY pagerank"""
    ):
        for group in {state, "ALL"} - {None}:
            ranks_by_group[group].append(rank)
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(ranks_by_group, (50, 90, 99))
    )
    for group, percentile, group_size, value in rows:
        ranks = ranks_by_group[group]
        tolerance = 0.001 * group_size + 1
        first_pos = bisect_left(ranks, value) + 1
        last_pos = bisect_right(ranks, value)
        assert group_size == len(ranks) and first_pos <= last_pos
        assert (
            first_pos - tolerance
            <= group_size * percentile / 100
            <= last_pos + tolerance
        )


def _check_communities(rows, dataset):
    edges = dataset.edges()
    community_by_node = _index_by_id(rows, brute_force.build_neighbours(edges))
    component_by_node = {
        node: component for node, component, _ in brute_force.components(edges)
    }
    for (label, size), members in brute_force.build_predecessors(
        list(community_by_node.items())
    ).items():
        assert (label, size) == (min(members), len(members))
        assert {component_by_node[member] for member in members} == {
            component_by_node[label]
        }
    if dataset.realistic:
        assert brute_force.modularity(edges, community_by_node) >= 0.5


def _check_leakage(rows, dataset):
    edges = brute_force.complete(dataset.edges())
    linked_nodes = set(brute_force.build_neighbours(edges))
    assert sum(row[1] for row in rows) == sum(
        follower in linked_nodes for follower, _ in edges
    )
    for (
        network,
        n_rows,
        n_outbound,
        top_external,
        leakage,
        top_share,
        top_destination,
    ) in rows:
        assert network in linked_nodes and (top_external in linked_nodes) == (
            n_outbound > 0
        )
        assert (
            (top_destination in linked_nodes)
            == (0 < (top_share or 0) <= 1)
            == (n_outbound > 0)
        )
        assert leakage == n_outbound / n_rows
    if dataset.realistic:
        assert sum(row[2] for row in rows) < 0.5 * len(edges)


def _check_predicted_types(rows, dataset):
    known_types = dict(
        dataset.rows(
            """SELECT replace(npi_code, '"', ''), min(provider_type)
               FROM providers JOIN taxonomy ON replace(f48, '"', '') = taxonomy_code GROUP BY ALL"""
        )
    )
    predictions = _index_by_id(rows, brute_force.provider_ids(dataset.edges()))
    assert all(
        label == known_types.get(node) for node, (label, _) in predictions.items()
    )
    label_counts = Counter(
        label for label, _ in predictions.values() if label is not None
    )
    assert {predicted for _, predicted in predictions.values()} <= (
        set(label_counts) or {None}
    )
    if dataset.realistic:
        n_correct = sum(label == predicted for label, predicted in predictions.values())
        assert n_correct >= 2 * max(label_counts.values())


def _check_recommendations(rows, dataset):
    pairs = list(
        {(src, dst) for src, dst in brute_force.complete(dataset.edges()) if src != dst}
    )
    successors = brute_force.build_successors(pairs)
    by_popularity = brute_force.most_referred(pairs, len(pairs))
    lines = dataset.rows("SELECT line FROM referral_lines")
    future_pairs = {tuple(line.split(",")[1::-1]) for (line,) in lines}
    candidates = set(by_popularity)

    recommendations = defaultdict(list)
    for follower, position, target, is_hit in sorted(rows):
        recommendations[follower].append(target)
        assert (position, is_hit) == (
            len(recommendations[follower]),
            (follower, target) in future_pairs,
        )
    assert set(recommendations) <= set(successors)

    baseline_hits = 0
    for follower, existing_targets in successors.items():
        excluded, recommended = existing_targets | {follower}, set(
            recommendations[follower]
        )
        baseline = list(
            itertools.islice(
                (node for node in by_popularity if node not in excluded), 10
            )
        )
        assert len(recommendations[follower]) == len(recommended) == len(baseline)
        assert recommended <= candidates and recommended.isdisjoint(excluded)
        baseline_hits += sum((follower, node) in future_pairs for node in baseline)
    if dataset.realistic:
        assert sum(row[3] for row in rows) >= 1.3 * baseline_hits


def _check_segments(rows, dataset):
    totals = defaultdict(lambda: np.zeros(4))
    for target, follower, quantity in dataset.rows("FROM referrals"):
        n_patients = max(quantity or 0, 0)
        totals[target] += (1, n_patients, 0, 0)
        totals[follower] += (0, 0, 1, n_patients)
    segment_by_node = _index_by_id(rows, set(totals) - {None})
    assert set(segment_by_node.values()) <= set(range(8))
    if dataset.realistic:
        assert len(set(segment_by_node.values())) == 8
        features = np.log1p([totals[node] for node in segment_by_node])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array(list(segment_by_node.values()))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(8)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (
            features**2
        ).sum()
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95


def _check_embeddings(rows, dataset):
    neighbours = brute_force.build_neighbours(dataset.edges())
    vectors = {
        node: np.array(vector)
        for node, vector in _index_by_id(rows, neighbours).items()
    }
    assert all(
        len(v) == 32 and abs(np.linalg.norm(v) - 1) < 1e-9 for v in vectors.values()
    )
    if dataset.realistic:
        rng, nodes = random.Random(1), sorted(vectors)
        edges = sorted((a, b) for a, adjacent in neighbours.items() for b in adjacent)
        trials = [(rng.choice(edges), rng.sample(nodes, 2)) for _ in range(5000)]
        edge_is_closer = [
            vectors[a] @ vectors[b] > vectors[c] @ vectors[d]
            for (a, b), (c, d) in trials
        ]
        assert np.mean(edge_is_closer) >= 0.85


def _check_outlier_scores(rows, dataset):
    scores = _index_by_id(
        rows, brute_force.provider_ids(brute_force.complete(dataset.edges()))
    )
    assert all(
        score >= 0 and (score >= 4) == bool(reason)
        for *_, score, reason in scores.values()
    )
    if dataset.realistic:
        assert (
            0 < np.mean([reason is not None for *_, reason in scores.values()]) < 0.05
        )
