"""Reusable DataFrame transformations.

General:    skew, links, ordering, summaries, edges
Ranking:    rank_rules (start here), rank_graph, rank_run, pagerank, grouped_pagerank, rank_state,
            walks
Reporting:  directory, report, standings, rank_sources, quality
Counting:   popularity, degrees, flows, sketches, similarity
Structure:  components, reachability, cohesion, propagation, small_graphs
"""
