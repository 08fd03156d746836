"""A move of all providers shuffles their votes once, and hubs choose like everybody else."""

from carewalk.models import communities
from carewalk.operators.links import Links
from carewalk.operators.skew import HotKeys
from carewalk.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.test_physical_plans import get_shuffle_keys


def test_votes_are_shuffled_once(frame):
    members_df = materialize(
        frame(
            [("a", "x", 1), ("b", "x", 1), ("c", "y", 1), ("h", "z", 3)],
            "node string, label string, degree bigint",
        )
    )
    edges = [edge for node in "abc" for edge in ((node, "h", 3), ("h", node, 1))]
    expected = [("a", "z", 1), ("b", "z", 1), ("c", "z", 1), ("h", "x", 3)]
    with Links(
        frame(edges, "src string, dst string, degree bigint"), n_rows=6
    ) as links:
        baseline_df = communities._choices(links, HotKeys({}, 1), members_df, "links")
        assert [
            keys for keys in get_shuffle_keys(baseline_df) if keys.startswith("node")
        ] == ["node"]
        assert_same_rows(baseline_df, expected)
        hot_key_df = communities._choices(
            links, HotKeys({"h": 2}, 2), members_df, "links"
        )
        assert_same_rows(hot_key_df, expected)
