"""Tests against hand-computed results, using synthetic rows with ties at the top-N cutoff."""

import pytest

from carewalk.operators import (
    degrees,
    directory,
    flows,
    quality,
    rank_sources,
    standings,
)
from carewalk.operators.rank_rules import RankSettings
from carewalk.sources.lines import parse_referrals
from tests.support.compare import assert_same_rows
from tests.support.datasets import (
    timestamp_at_day,
    make_directory_line,
    directory_row,
    make_npi,
)

RANKS_SCHEMA = "user_id string, pagerank double"
TIED_RANKS = [("c", 0.2), ("a", 0.5), ("d", 0.1), ("b", 0.2)]


def test_unreportable_provider_is_in_top_n_only_if_it_wins_tiebreak(frame):
    directory_lines = [
        make_directory_line("a"),
        make_directory_line("c", code="unknown"),
    ]
    providers_df = frame([*map(directory_row, directory_lines)], "providers")
    unreportable_df = quality.find_unreportable_providers(
        frame(TIED_RANKS, RANKS_SCHEMA), providers_df, frame([["C0"]], "taxonomy"), 2
    )
    assert_same_rows(
        unreportable_df,
        [
            ("b", 0.2, "no_directory_row", True),
            ("c", 0.2, "no_taxonomy_match", False),
            ("d", 0.1, "no_directory_row", False),
        ],
    )


def test_top_n_coverage_counts_edges_within_each_cutoff(graph):
    referrals_df = graph(["ba", "ba", "ca", "ab", "db", "bc", "dc", "ad"])
    assert_same_rows(
        degrees.compute_top_n_coverage(referrals_df, [1, 2, 3]),
        [(1, 1, 3, 0, 0, 0.0), (2, 2, 2, 3, 2, 3 / 8), (3, 3, 2, 5, 3, 5 / 8)],
    )


@pytest.mark.parametrize(
    ("targets", "overlap"), [("dddbbcc", 1), ("dddcca", 0), ("aaabbc", 2)]
)
def test_rank_and_degree_top_n_break_ties_by_smaller_id(frame, graph, targets, overlap):
    referrals_df = graph([("x", target) for target in targets])
    agreement_df = standings.agreement_with_degree(
        frame(TIED_RANKS, RANKS_SCHEMA), referrals_df, 2
    )
    assert_same_rows(agreement_df.drop("spearman"), [(4, overlap)])


def test_contributors_are_listed_for_top_targets_only(frame):
    adjacency = {"a": ["b", "c"], "b": ["a"], "c": ["a"], "d": ["a"]}
    state_df = frame(
        [(node, rank, adjacency[node]) for node, rank in TIED_RANKS], "saved_ranks"
    )
    assert_same_rows(
        rank_sources.top_contributors(state_df, n_targets=2, per_target=1),
        [("a", "b", 1, 0.2, 0.4), ("b", "a", 1, 0.25, 1.0)],
    )


def test_provider_reentering_top_n_counts_as_new(frame):
    step_ranks = [(3, 2, 2), (3, 1, 2), (2, 3, 2), (2, 2, 1)]
    rows = [
        (n, *pair)
        for n, ranks in enumerate(step_ranks, start=1)
        for pair in zip("abc", ranks)
    ]
    changes_df = standings.top_list_changes(frame(rows, f"step int, {RANKS_SCHEMA}"), 2)
    assert_same_rows(
        changes_df, [(1, 2, 2, 0), (2, 2, 1, 0), (3, 2, 1, 1), (4, 2, 0, 2)]
    )


def test_rank_from_untrusted_referrer_is_traced_to_target(graph, frame):
    settings = RankSettings(damping=0.5, max_steps=1)
    trusted_df = frame(["a", "b"], "npi_code string")
    shares_df = rank_sources.untrusted_shares(
        graph(["ab", "ba", "xa"]), trusted_df, settings
    )
    assert_same_rows(
        shares_df, [("a", 0.5, 1 / 3), ("b", 1 / 3, 0.0), ("x", None, None)]
    )


def test_sole_destinations_counts_referrers_with_one_target_per_classification(
    graph, frame
):
    classifications_df = frame(
        ["xL", "yL", "zH"], "provider_id string, classification string"
    )
    result_df = flows.sole_destinations(
        graph(["ax", "ax", "bx", "by", "bz", "bq"]), classifications_df
    )
    assert_same_rows(result_df, [("x", "L", 2, 1), ("y", "L", 1, 0), ("z", "H", 1, 1)])


def test_counts_referrals_from_closure_inclusive_to_next_record_exclusive(frame):
    provider_id = make_npi(1)
    kind_by_day = {0: "1", 7: "", 14: "1"}
    provider_lines = [
        (
            n,
            timestamp_at_day(n),
            timestamp_at_day(n),
            make_directory_line(provider_id, kind=k),
        )
        for n, k in kind_by_day.items()
    ]
    referrer_by_day = {6: "a", 7: "a", 9: "a", 13: "b", 14: "c"}
    referral_lines = [
        (n, timestamp_at_day(n), timestamp_at_day(n), f"{provider_id},{referrer}")
        for n, referrer in referrer_by_day.items()
    ]
    result_df = quality.count_referrals_while_closed(
        parse_referrals(frame(referral_lines, "referral_lines")),
        directory.whole_records(frame(provider_lines, "provider_lines")),
    )
    closed_at, last_referred_at = (
        timestamp_at_day(n).replace(tzinfo=None) for n in (7, 13)
    )
    assert_same_rows(result_df, [(provider_id, closed_at, 3, 2, last_referred_at)])
