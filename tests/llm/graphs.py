"""Reference implementation of connected components using breadth-first search."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, list]:
    """Map each node to the members of its connected component."""
    adjacency, components = defaultdict(set), {}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    for start in nodes:
        if start not in components:
            components[start] = members = [start]
            for node in members:
                for neighbor in adjacency[node] - components.keys():
                    components[neighbor] = members
                    members.append(neighbor)
    return components


def min_member_id(rows: list[tuple], members: list[int]) -> int | None:
    return min({rows[member][0] for member in members} - {None}, default=None)
