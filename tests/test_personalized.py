"""Personalized PageRank shuffles once per step; the last step covers only candidate nodes."""

from pyspark.sql.functions import lit, zeroifnull
from carewalk.operators.rank_graph import RankGraph
from carewalk.scratch import materialize
from tests.test_graph_algorithms import make_random_edges
from tests.test_physical_plans import get_shuffle_keys


def test_each_step_adds_one_shuffle(graph):
    with RankGraph(graph(make_random_edges("t", 10, 30)), n_rows=50_000) as rank_graph:
        nodes = materialize(rank_graph.all_ends()).rows
        initial_state = nodes.withColumn("x", lit(1.0))
        score_exprs = {"x": zeroifnull("x_inflow")}
        assert [
            len(get_shuffle_keys(rank_graph.walk(nodes, initial_state, score_exprs, n)))
            for n in (1, 3)
        ] == [2, 4]
