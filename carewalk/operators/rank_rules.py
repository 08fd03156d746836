"""Shared PageRank logic: the update formula, the convergence check and their settings.

The nodes are the distinct followers, and N is the number of non-null ones. Every node is
initialized to 1/N. In each iteration a node distributes its rank across its outgoing referrals,
and its new rank is `(1 - damping) / N + damping * inflow`. A node with no inflow has a null rank
from then on. Rank sent to providers with no outgoing referrals is lost, and ranks are not
renormalized.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, try_divide

CONTINUE = "continue"
CONVERGED = "converged"
LIMIT = "limit"


class UnrankableGraphError(ValueError):
    """Raised when the graph has no followers, or consecutive steps have no comparable ranks."""


def validate_damping(damping: float) -> None:
    """Raise `ValueError` if `damping` is outside [0, 1]."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}.")


@dataclass(frozen=True)
class RankSettings:
    """PageRank parameters and stopping criteria.

    Attributes:
        damping: the damping factor, i.e. the fraction of rank propagated along referrals.
        threshold: the run converges once every absolute rank change is below this value.
        max_steps: the maximum number of iterations.
        scale_threshold: divide the threshold by N, which keeps it meaningful on large graphs.
        strict: raise `UnrankableGraphError` instead of returning empty or all-null ranks.
    """

    damping: float = 0.85
    threshold: float = 0.00004
    max_steps: int = 5
    scale_threshold: bool = False
    strict: bool = True

    def __post_init__(self) -> None:
        validate_damping(self.damping)
        if self.threshold < 0:
            raise ValueError(f"threshold must not be negative, not {self.threshold}.")
        if self.max_steps < 1:
            raise ValueError(f"max_steps must be at least 1, not {self.max_steps}.")

    def status(self, step: int, max_diff: float | None, node_count: int) -> str:
        """Return `CONVERGED`, `LIMIT` or `CONTINUE` given a step and its maximum rank change."""
        threshold = (
            self.threshold / max(node_count, 1)
            if self.scale_threshold
            else self.threshold
        )
        if max_diff is not None and max_diff < threshold:
            return CONVERGED
        return LIMIT if step >= self.max_steps else CONTINUE


DEFAULT_SETTINGS = RankSettings()
# For downstream analyses, where an unrankable graph should produce an empty result.
LENIENT_SETTINGS = RankSettings(strict=False)


def start_rank(node_count: Column | int) -> Column:
    """Return the initial rank of every node, 1/N."""
    return try_divide(lit(1.0), lit(node_count))


def new_rank(
    inflow_col: str, damping: Column | float, node_count: Column | int
) -> Column:
    """Return a node's updated rank, or null if its inflow is null."""
    damping = lit(damping).cast("double")
    return try_divide(1.0 - damping, lit(node_count)) + damping * col(inflow_col)


def rank_change() -> Column:
    """Return the absolute change from `previous_pagerank` to `pagerank`; null if either is null."""
    return expr("abs(pagerank - previous_pagerank)")


def require_followers(node_count: int) -> None:
    """Raise `UnrankableGraphError` if the graph has no nodes."""
    if node_count < 1:
        raise UnrankableGraphError(
            "No referral has a follower, so there is nothing to rank."
        )


def require_comparable(max_diff: float | None) -> None:
    """Raise `UnrankableGraphError` if there is no `max_diff` to check convergence with."""
    if max_diff is None:
        raise UnrankableGraphError(
            "No provider has a rank both before and after the step, so convergence cannot be "
            "tested. Rank only survives where a cycle of referrals feeds it."
        )
