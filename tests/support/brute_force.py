"""Brute-force reference graph algorithms over lists of (follower, target) edges."""

from collections import Counter, defaultdict

import numpy as np


def provider_ids(edges: list[tuple]) -> set[str]:
    return {node for edge in edges for node in edge} - {None}


def complete(edges: list[tuple]) -> list[tuple]:
    return [(a, b) for a, b in edges if None not in (a, b)]


def build_successors(edges: list[tuple]) -> defaultdict[str, set]:
    successors = defaultdict(set)
    for follower, target in edges:
        successors[follower].add(target)
    return successors


def build_predecessors(edges: list[tuple]) -> defaultdict[str, set]:
    return build_successors([edge[::-1] for edge in edges])


def build_neighbours(edges: list[tuple]) -> defaultdict[str, set]:
    valid_edges = [(a, b) for a, b in complete(edges) if a != b]
    return build_successors(valid_edges + [(b, a) for a, b in valid_edges])


def reachable(
    start: str, adjacency: defaultdict[str, set], allowed: set[str]
) -> set[str]:
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {
            other for node in frontier for other in adjacency[node] if other in allowed
        } - visited
        visited |= frontier
    return visited


def components(edges: list[tuple]) -> list[tuple]:
    neighbours = build_neighbours(edges)
    unassigned = provider_ids(edges)
    rows = []
    while unassigned:
        component = reachable(next(iter(unassigned)), neighbours, unassigned)
        component_id = min(component)
        rows += [(member, component_id, len(component)) for member in component]
        unassigned -= component
    return rows


def strong_groups(edges: list[tuple]) -> list[tuple]:
    edges = complete(edges)
    successors = build_successors(edges)
    predecessors = build_predecessors(edges)
    unassigned = provider_ids(edges)
    rows = []
    for node in sorted(
        unassigned, key=lambda node: -len(successors[node]) * len(predecessors[node])
    ):
        if node in unassigned:
            component = reachable(node, successors, unassigned) & reachable(
                node, predecessors, unassigned
            )
            component_id, is_closed = min(component), all(
                successors[member] <= component for member in component
            )
            rows += [
                (member, component_id, len(component), is_closed)
                for member in component
            ]
            unassigned -= component
    return rows


def null_steps(edges: list[tuple]) -> list[tuple]:
    predecessors = build_predecessors(edges)
    followers = {follower for follower, _ in edges}
    ranked, null_step_by_node, step = set(followers), {}, 1
    while newly_null := {
        node for node in ranked if node is None or predecessors[node].isdisjoint(ranked)
    }:
        null_step_by_node |= dict.fromkeys(newly_null, step)
        ranked -= newly_null
        step += 1
    return [(node, null_step_by_node.get(node)) for node in followers - {None}]


def most_referred(edges: list[tuple], top_n: int) -> list[str]:
    in_degree = Counter(target for _, target in edges if target is not None)
    return sorted(in_degree, key=lambda target: (-in_degree[target], target))[:top_n]


def nearest_members(edges: list[tuple], top_n: int) -> list[tuple]:
    predecessors = build_predecessors(complete(edges))
    nearest = frontier = {member: (0, member) for member in most_referred(edges, top_n)}
    while frontier:
        candidates_by_node = defaultdict(list)
        for node, (hops, member) in frontier.items():
            for predecessor in predecessors[node]:
                if predecessor not in nearest:
                    candidates_by_node[predecessor].append((hops + 1, member))
        frontier = {
            node: min(candidates) for node, candidates in candidates_by_node.items()
        }
        nearest = nearest | frontier
    return [(node, *nearest.get(node, (None, None))) for node in provider_ids(edges)]


def core(edges: list[tuple], k: int) -> list[tuple]:
    neighbours = build_neighbours(edges)
    members = set(neighbours)
    while low_degree_nodes := {
        node for node in members if len(neighbours[node] & members) < k
    }:
        members -= low_degree_nodes
    return [(node, len(neighbours[node] & members)) for node in members]


def two_hop_reach(edges: list[tuple]) -> dict[str, int]:
    successors = build_successors(complete(edges))
    return {
        node: len(one_hop.union(*(successors[other] for other in one_hop)) - {node})
        for node, one_hop in list(successors.items())
    }


def walk_probabilities(edges: list[tuple], damping: float = 0.85) -> dict[str, float]:
    edges = complete(edges)
    if not edges:
        return {}
    index = {node: i for i, node in enumerate(provider_ids(edges))}
    sources, targets = np.array([[index[a], index[b]] for a, b in edges]).T
    out_degree = np.bincount(sources)[sources]
    ranks = np.full(len(index), 1 / len(index))
    for _ in range(200):
        contributions = damping * np.bincount(
            targets, ranks[sources] / out_degree, len(index)
        )
        ranks = contributions + (1 - contributions.sum()) / len(index)
    return dict(zip(index, ranks.tolist()))


def modularity(edges: list[tuple], community: dict[str, str]) -> float:
    adjacency = build_neighbours(edges)
    volumes = Counter()
    for node, neighbours in adjacency.items():
        volumes[community[node]] += len(neighbours)
    internal_degree = sum(
        community[a] == community[b]
        for a, neighbours in adjacency.items()
        for b in neighbours
    )
    total_degree = volumes.total()
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def betweenness(edges: list[tuple]) -> dict[str, float]:
    """Compute betweenness centrality from all-pairs distances and shortest-path counts."""
    unique_edges = {(a, b) for a, b in complete(edges) if a != b}
    index = {node: i for i, node in enumerate(provider_ids(unique_edges))}
    n = len(index)
    adjacency, path_counts = np.zeros((n, n)), np.eye(n)
    for a, b in unique_edges:
        adjacency[index[a], index[b]] = 1
    distance = np.where(path_counts > 0, 0, np.inf)
    frontier = path_counts
    hops = 0
    while (frontier := frontier @ adjacency * (path_counts == 0)).any():
        path_counts, hops = path_counts + frontier, hops + 1
        distance[frontier > 0] = hops

    def compute_centrality(v: int) -> float:
        on_shortest_path = distance[:, [v]] + distance[v] == distance
        on_shortest_path[v], on_shortest_path[:, v] = False, False
        return (
            path_counts[:, v]
            @ (on_shortest_path * path_weights)
            @ path_counts[v]
            / max((n - 1) * (n - 2), 1)
        )

    path_weights = 1 / np.maximum(path_counts, 1)
    return {node: float(compute_centrality(i)) for node, i in index.items()}


def exposure(contacts: list[tuple]) -> list[tuple]:
    """Find earliest exposures in one chronological pass over (time, follower, target) contacts."""
    edges = [contact[1:] for contact in contacts]
    origins, exposures = most_referred(edges, 1), {}
    for ts, follower, target in sorted(contacts):
        if target not in origins and (
            follower in origins or exposures.get(follower, [ts])[0] < ts
        ):
            exposures.setdefault(target, (ts, follower))
    return [
        (n, n in origins, *exposures.get(n, (None, None))) for n in provider_ids(edges)
    ]
