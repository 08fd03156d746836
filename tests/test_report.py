import pytest

from carewalk.operators.popularity import PopularSet
from carewalk.operators.report import top_providers
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import make_directory_line, directory_row


@pytest.fixture
def report(frame):
    def get_top_provider_ids(ranks, entries, top_n, codes=("C0",), **options):
        report_df = top_providers(
            frame(list(ranks.items()), "user_id string, pagerank double"),
            frame(
                [directory_row(make_directory_line(id_, code=c)) for id_, c in entries],
                "providers",
            ),
            frame([[code] for code in codes], "taxonomy"),
            top_n,
            **options,
        )
        return "".join(row.npi_code for row in report_df.collect())

    return get_top_provider_ids


def test_top_n_excludes_providers_missing_directory_or_taxonomy_match(report):
    ranks = {"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}
    assert report(ranks, [("b", "unknown"), ("c", "C0"), ("d", "C0")], top_n=2) == "cd"


def test_duplicate_directory_and_taxonomy_rows_count_toward_top_n(report):
    entries = [("a", "C0"), ("a", "C1"), ("b", "C1"), ("c", "C0")]
    assert (
        report({"a": 0.5, "b": 0.3, "c": 0.2}, entries, 4, ["C0", "C1", "C1"]) == "aaab"
    )


def test_breaks_ties_by_ascending_id_and_sorts_null_ranks_last(report):
    ranks = {"a": None, "b": 0.3, "c": 0.1 + 0.2}
    entries = [(id_, "C0") for id_ in "abc"]
    assert report(ranks, entries, top_n=10) == "bca"
    assert report(ranks, entries, top_n=10, exact_order=True) == "cba"


def test_popular_set_counts_all_rows_breaks_ties_by_id_and_keeps_duplicates(graph):
    referrals = graph(
        ["ab", "ab", "bb", "ba", "ac", "cb", (None, "a"), "dc", *[("a", None)] * 9]
    )
    popular = PopularSet.of(referrals, 2)
    assert collect_rows(popular.members) == [(1, "b", 4), (2, "a", 2)]
    filtered_df = popular.keep(referrals, "user_id", "follower_id").select(
        "follower_id", "user_id"
    )
    assert_same_rows(filtered_df, ["ab", "ab", "bb", "ba"])
