"""Brute-force reference implementations of the graph and similarity operators."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations


def bfs_distances(start: object, adjacency: dict) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for source, destination in edges:
        adjacency[source].add(destination)
    return adjacency


def find_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = build_adjacency([*edges, *(edge[::-1] for edge in edges)])
    components = {}
    for node in sorted(adjacency):
        if node not in components:
            components |= dict.fromkeys(bfs_distances(node, adjacency), node)
    return components


def shortest_paths(edges: list[tuple]) -> Iterator[tuple]:
    adjacency = build_adjacency(edges)
    for start in adjacency:
        distances = bfs_distances(start, adjacency)
        yield from ((start, end, hops) for end, hops in distances.items() if hops)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left else 0.0


def find_similar_pairs(sets: dict[int, set], threshold: float) -> Iterator[tuple]:
    for a, b in combinations(sorted(sets), 2):
        if (similarity := jaccard(sets[a], sets[b])) >= threshold:
            yield a, b, similarity
