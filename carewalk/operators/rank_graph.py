"""The weighted referral graph and the score propagation step used by ranking algorithms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from carewalk.operators.links import Links
from carewalk.scratch import materialize

# Materialize a walk after this many iterations to bound its query plan and the work lost on failure.
STEPS_PER_PLAN = 5

# Rows with a null follower act as a single source node. Its key is the empty string and every real
# id is prefixed, so it can take part in a regular equi-join without colliding with a real id.
_SENDER_KEY = "coalesce('#' || {}, '') AS src"
_SENDER_ID = "if(src = '', NULL, substr(src, 2)) AS user_id"
_OUT_WEIGHT = "zeroifnull(sum(weight)) AS out_weight"


class RankGraph(Links):
    """Referral rows aggregated into weighted edges and cached for reuse across iterations.

    Edges and scores are stored separately, so an iteration shuffles scores and partial sums but
    never the graph, and no provider's adjacency list has to fit into one row or one task.
    """

    def __init__(
        self,
        referrals: DataFrame,
        weight: Column | None = None,
        by: Sequence[str] = (),
        n_rows: int | None = None,
    ):
        """Build the graph with a per-row `weight` (1 by default); null weights contribute nothing.

        `by` lists the grouping columns that split the rows into separate graphs.
        """
        self._by = list(by)
        weighted = referrals.withColumn("weight", lit(1) if weight is None else weight)
        edges = weighted.selectExpr(
            *by,
            _SENDER_KEY.format("follower_id"),
            "user_id AS dst",
            "if(user_id IS NULL, NULL, double(weight)) AS weight",
        )
        super().__init__(edges, by, n_rows, add_up="weight")

    def followers(self) -> DataFrame:
        """Return the distinct followers, including null, as `user_id` with their `out_weight`."""
        sources = self.edges.groupBy(*self._by, "src").agg(expr(_OUT_WEIGHT))
        return sources.selectExpr(*self._by, _SENDER_ID, "out_weight")

    def all_ends(self) -> DataFrame:
        """Like `followers`, but also include ids that appear only as referral targets."""
        sources = self.edges.selectExpr(*self._by, _SENDER_ID, "weight")
        targets = self.edges.selectExpr(*self._by, "dst AS user_id", "NULL AS weight")
        return (
            sources.union(targets).groupBy(*self._by, "user_id").agg(expr(_OUT_WEIGHT))
        )

    def links_from(self, nodes: DataFrame) -> DataFrame:
        """Return edges from `node` (as `src`) to `user_id`, with weights normalized by `out_weight`."""
        sources = nodes.selectExpr(
            *self._by, _SENDER_KEY.format("user_id"), "node", "out_weight"
        )
        normalized_weight = "try_divide(weight, out_weight) AS weight"
        edges = self.send(sources).selectExpr(
            *self._by, "node AS src", "dst AS user_id", normalized_weight
        )
        return edges.filter("weight IS NOT NULL")

    def shares(
        self,
        state: DataFrame,
        score_cols: Sequence[str],
        max_sources: int | None = None,
    ) -> DataFrame:
        """Return each edge's target `user_id` and its score contributions as `<score>_inflow`.

        `max_sources` is an upper bound on the number of source nodes, if known.
        """
        sources = state.filter(
            f"coalesce({', '.join(score_cols)}) IS NOT NULL"
        ).selectExpr(
            *self._by,
            _SENDER_KEY.format("user_id"),
            *(f"try_divide({score}, out_weight) AS {score}" for score in score_cols),
        )
        contribution_exprs = (
            f"{score} * weight AS {score}_inflow" for score in score_cols
        )
        return self.send(sources, max_sources).selectExpr(
            *self._by, "dst AS user_id", *contribution_exprs
        )

    def gather(self, state: DataFrame, score_cols: Sequence[str]) -> DataFrame:
        """Distribute scores over outgoing edges and add each node's incoming sum as `<score>_inflow`.

        `state` has one row per graph and `user_id`, with `out_weight` and otherwise only numeric
        columns. A null score contributes nothing, and the inflow is null if a node receives no
        contributions. Contributions to ids missing from `state` are dropped.
        """
        keys = [*self._by, "user_id"]
        value_cols = [name for name in state.columns if name not in keys]
        # Grouping a node's state row with its contributions takes one shuffle; a join takes two.
        return (
            self.shares(state, score_cols)
            .unionByName(state, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                *(expr(f"max({name}) AS {name}") for name in value_cols),
                *(
                    expr(f"sum({score}_inflow) AS {score}_inflow")
                    for score in score_cols
                ),
            )
            .filter("out_weight IS NOT NULL")
        )

    def walk(
        self,
        nodes: DataFrame,
        state: DataFrame,
        score_exprs: Mapping[str, Column],
        n_steps: int = 1,
        target_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Advance `state` by `n_steps` iterations, computing new scores from the inflows alone.

        Contributions are aggregated in the partition that holds the target's outgoing edges, so
        nothing else is shuffled unless a source key is salted. The result includes `src` so that
        further iterations can continue from it.

        Args:
            nodes: the static part of `state`: its keys, `out_weight` and numeric columns.
            state: one row per node with all scores, none of them null.
            score_exprs: the update for each score, over the columns of `nodes` and `<score>_inflow`.
            n_steps: the number of iterations to run.
            target_ids: a small set of `user_id`s; if given, the last iteration computes only these.
        """

        def with_source_key(df: DataFrame) -> DataFrame:
            key_exprs = [] if "src" in df.columns else [_SENDER_KEY.format("user_id")]
            return df.selectExpr("*", *key_exprs)

        keys = [*self._by, "src"]
        node_attrs = with_source_key(nodes).drop("user_id")
        normalized_scores = [
            f"try_divide({score}, out_weight) AS {score}" for score in score_exprs
        ]
        contribution_exprs = [
            f"{score} * weight AS {score}_inflow" for score in score_exprs
        ]
        agg_exprs = [
            f"max({name}) AS {name}" for name in node_attrs.columns if name not in keys
        ]
        agg_exprs += [f"sum({score}_inflow) AS {score}_inflow" for score in score_exprs]
        for step in range(n_steps):
            if step and step % STEPS_PER_PLAN == 0:
                state = materialize(state).rows
            messages = self.send(
                with_source_key(state).selectExpr(*keys, *normalized_scores)
            )
            contributions = messages.selectExpr(
                *self._by, _SENDER_KEY.format("dst"), *contribution_exprs
            )
            combined = contributions.unionByName(node_attrs, allowMissingColumns=True)
            if target_ids is not None and step == n_steps - 1:
                combined = combined.join(
                    broadcast(with_source_key(target_ids)), "src", "left_semi"
                )
            aggregated = (
                combined.groupBy(*keys)
                .agg(*map(expr, agg_exprs))
                .withColumns(dict(score_exprs))
            )
            state = aggregated.selectExpr(_SENDER_ID, *node_attrs.columns, *score_exprs)
        return state
