"""Test the models on synthetic graphs with known ground truth."""

import itertools
import json
import os
import random

import pytest

from carewalk.models.communities import find_communities
from carewalk.models.embeddings import embed_providers
from carewalk.models.outliers import score_against_peers
from carewalk.models.provider_types import predict_types
from carewalk.models.segments import segment_providers
from carewalk.plans import learning
from carewalk.queries.learning import recommend_referrals
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows

PROVIDER_TYPES_SCHEMA = "provider_id string, provider_type string"


def make_clique_edges(prefixes, size):
    return [
        (f"{prefix}{a}", f"{prefix}{b}")
        for prefix in prefixes
        for a, b in itertools.permutations(range(size), 2)
    ]


def test_detects_communities_despite_shared_hub(graph):
    members = [f"{prefix}{i}" for prefix in "abcde" for i in range(6)]
    edges = [
        *make_clique_edges("abcde", 6),
        *((member, "lab") for member in members),
        "xy",
    ]
    result = find_communities(graph(edges))
    community_by_provider = {
        provider: name for provider, name, _ in collect_rows(result.named())
    }
    assert all(community_by_provider[member] == f"{member[0]}0" for member in members)
    assert community_by_provider["y"] == "x"
    assert result.modularity == pytest.approx(
        brute_force.modularity(edges, community_by_provider)
    )


@pytest.mark.parametrize(
    ("senders", "receivers"), [(200, 1), (6, 6)], ids=["stars", "two-sided"]
)
def test_detects_bipartite_communities(graph, senders, receivers):
    edges = [
        (f"{prefix}-sender{a}", f"{prefix}-receiver{b}")
        for prefix, a, b in itertools.product(
            "abcdefgh", range(senders), range(receivers)
        )
    ]
    max_modularity = 1 - 1 / 8
    assert find_communities(graph(edges)).modularity > 0.9 * max_modularity


def test_communities_merge_until_modularity_gain_is_below_threshold(graph):
    ring = [(f"r{n}", f"r{(n + 1) % 600}") for n in range(600)]
    loose, tight = (
        find_communities(graph(ring), min_gain, min_tie=0) for min_gain in (0.5, 0.001)
    )
    assert len(loose.levels) == 2 < len(tight.levels)
    assert tight.levels == sorted(tight.levels) and tight.modularity > 0.9


def test_many_cliques_joined_by_bridges_are_not_merged(graph):
    prefixes = [f"n{i}-" for i in range(80)]
    bridges = [(f"{a}0", f"{b}1") for a, b in itertools.pairwise(prefixes)]
    members = collect_rows(
        find_communities(graph(make_clique_edges(prefixes, 6) + bridges)).named()
    )
    assert {size for *_, size in members} == {6}


def make_labeled_graph():
    rng = random.Random(2)
    next_type = {"g": "s", "s": "l", "l": "g"}
    types = {f"{label}{i}": label for label in next_type for i in range(15)}
    edges = [
        (p, f"{next_type[types[p]]}{rng.randrange(15)}")
        for p in types
        for _ in range(3)
    ]
    return edges, types


def test_predicts_missing_types_from_referral_patterns(graph, frame):
    edges, types = make_labeled_graph()
    labeled = [
        (provider, label)
        for provider, label in types.items()
        if not provider.endswith("3")
    ]
    rows = collect_rows(
        predict_types(graph(edges), frame(labeled, PROVIDER_TYPES_SCHEMA))
    )
    assert {provider: predicted for provider, _, predicted in rows} == types


def test_type_prediction_supports_high_cardinality_labels(graph, frame):
    labels = [f"type{i}-" for i in range(210)]
    labeled = [(f"{label}{i}", label) for label in labels for i in range(7)]
    rows = collect_rows(
        predict_types(
            graph(make_clique_edges(labels, 8)), frame(labeled, PROVIDER_TYPES_SCHEMA)
        )
    )
    assert len(rows) == 210 * 8 and all(predicted in labels for *_, predicted in rows)
    assert sum(
        provider.startswith(predicted) for provider, _, predicted in rows
    ) > 0.98 * len(rows)


def test_single_label_is_predicted_for_all_providers(graph, frame):
    predicted = predict_types(
        graph(["ab", "bc", "dd"]), frame([("a", "only")], PROVIDER_TYPES_SCHEMA)
    )
    assert_same_rows(predicted.select("predicted_type"), [("only",)] * 4)


def test_provider_label_does_not_leak_into_own_prediction(graph, frame):
    edges, types = make_labeled_graph()
    incident_edges = [
        edge for other in [*types, "me"] for edge in (("me", other), (other, "me"))
    ]
    referrals = graph(edges + incident_edges)
    predictions = {
        predict_types(
            referrals, frame([*types.items(), ("me", label)], PROVIDER_TYPES_SCHEMA)
        )
        .filter("provider_id = 'me'")
        .first()
        .predicted_type
        for label in ("g", "l", "a type of its own")
    }
    assert len(predictions) == 1


def test_recommends_in_network_providers_first_and_reports_hits(graph, tmp_path):
    edges = [
        edge
        for edge in make_clique_edges("a", 5) + make_clique_edges("b", 8)
        if edge != ("a0", "a3")
    ]
    scorecard = tmp_path / "scorecard.json"
    holdout_df = graph([("a0", "a3"), ("a0", "a3"), ("a1", "b1"), ("b1", "a4")])
    result_df = learning.recommend(
        graph(edges), holdout_df, str(tmp_path / "out"), str(scorecard), k=2
    )
    expected = [("a0", 1, "a3", True), ("a0", 2, "b0", False)]
    assert_same_rows(result_df.filter("follower_id = 'a0'"), expected)
    assert json.loads(scorecard.read_text()) == {
        "n_suggestions": 26,
        "hits": 2,
        "baseline_hits": 1,
    }


def test_segments_are_numbered_by_ascending_activity(graph):
    edges = [*make_clique_edges("b", 4) * 20, *make_clique_edges("pqrst", 2)]
    segments = dict(collect_rows(segment_providers(graph(edges), k=2)))
    assert segments == {provider: int(provider[0] == "b") for provider in segments}


@pytest.mark.parametrize(
    ("max_steps", "report"), [(1, "at the limit"), (100, "converged")]
)
def test_segmentation_logs_convergence_status(graph, caplog, max_steps, report):
    caplog.set_level("INFO", "carewalk")
    segment_providers(graph(make_labeled_graph()[0]), k=3, max_steps=max_steps)
    assert report in caplog.text


def test_providers_with_identical_features_form_one_segment(graph):
    assert_same_rows(segment_providers(graph(["ab", "ba"]), k=8), [("a", 0), ("b", 0)])


def test_embeddings_ignore_row_order_direction_and_duplicates(graph):
    edges = ["ab", "bc", "cd", "xy"]
    reversed_edges = [edge[::-1] for edge in reversed(edges)] * 2
    first, second = (
        dict(collect_rows(embed_providers(graph(e), 4, steps=2)))
        for e in (edges, reversed_edges)
    )
    assert all(
        second[provider] == pytest.approx(first[provider]) for provider in "abcdxy"
    )


def test_flags_only_injected_outliers_for_review(graph, frame):
    normal_edges = [
        (f"p{n}", f"p{(n + gap) % 60}") for n in range(60) for gap in (1, 2, 5)
    ]
    outlier_edges = [*[("p1", "p2")] * 30, *((f"shell{n}", "p7") for n in range(20))]
    specialties = frame(
        [(f"p{n}", "Doctors", "General" if n < 50 else "Rare") for n in range(60)],
        "provider_id string, provider_type string, classification string",
    )
    scored = score_against_peers(
        graph(normal_edges + outlier_edges), specialties
    ).collect()
    reasons = {row.provider_id: row.review_for for row in scored if row.review_for}
    peers = {row.provider_id: (row.peer_group, row.n_peers) for row in scored}
    assert reasons == {"p1": "steering", "p7": "captive_feed"}
    assert [peers[provider] for provider in ("p1", "p55", "shell1")] == [
        ("Doctors / General", 50),
        ("Doctors", 60),
        ("all providers", 80),
    ]
