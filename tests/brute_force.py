"""Brute-force reference implementations for small inputs."""

from collections import defaultdict


def compute_hop_distances(start, edges):
    adjacency = defaultdict(list)
    for node, neighbor in edges:
        adjacency[node].append(neighbor)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def find_connected_components(edges):
    """Return the connected components with more than one node."""
    symmetric_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    components = set()
    unvisited = {node for node, _ in symmetric_edges}
    while unvisited:
        component = frozenset(compute_hop_distances(unvisited.pop(), symmetric_edges))
        components.add(component)
        unvisited -= component
    return components


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def compute_greedy_cover(memberships):
    """Run greedy set cover for each problem in the (problem, owner, item) rows.

    Yield (problem, pick number, owner, newly covered count, uncovered count) for each selected set.
    """
    problems = defaultdict(lambda: defaultdict(set))
    for problem, owner, item in memberships:
        problems[problem][owner].add(item)
    for problem, sets in problems.items():
        uncovered, pick_no = set().union(*sets.values()), 0
        while uncovered:
            neg_gain, owner = min(
                (-len(items & uncovered), owner) for owner, items in sets.items()
            )
            uncovered, pick_no = uncovered - sets[owner], pick_no + 1
            yield problem, pick_no, owner, -neg_gain, len(uncovered)
