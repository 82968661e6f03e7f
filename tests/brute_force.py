"""Brute-force reference implementations for verifying the Spark operators on small graphs."""

from collections import Counter, defaultdict
from itertools import combinations


def is_person(vertex):
    return vertex.startswith("n")


def directed_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def undirected_adjacency(links):
    return directed_adjacency([*links, *(link[::-1] for link in links)])


def distinct_people(links):
    return sorted({person for _, person in links})


def shortest_paths(adjacency, source, max_hops=None):
    """Return a shortest path to each reachable vertex, breaking ties by the smallest predecessor."""
    paths, frontier = {source: (source,)}, [source]
    while frontier and (max_hops is None or len(paths[frontier[0]]) <= max_hops):
        new_paths = {}
        for parent in sorted(frontier):
            for vertex in adjacency[parent] - paths.keys():
                new_paths.setdefault(vertex, (*paths[parent], vertex))
        paths |= new_paths
        frontier = list(new_paths)
    return paths


def degrees(adjacency, source, max_degrees=None):
    paths = shortest_paths(
        adjacency, source, None if max_degrees is None else 2 * max_degrees
    )
    return {
        vertex: len(path) // 2 for vertex, path in paths.items() if is_person(vertex)
    }


def all_shortest_chains(adjacency, source):
    """Return all shortest paths from `source` to each reachable vertex."""
    paths, frontier = {source: [(source,)]}, [source]
    while frontier:
        new_paths = defaultdict(list)
        for parent in frontier:
            for vertex in adjacency[parent] - paths.keys():
                new_paths[vertex] += [(*path, vertex) for path in paths[parent]]
        paths |= new_paths
        frontier = list(new_paths)
    return paths


def all_simple_chains(adjacency, path, max_degrees):
    """Yield every simple path that extends `path` to another person within `max_degrees`."""
    if len(path) > 2 * max_degrees:
        return
    for vertex in adjacency[path[-1]] - set(path):
        if is_person(vertex):
            yield (*path, vertex)
        yield from all_simple_chains(adjacency, (*path, vertex), max_degrees)


def groups(links, people):
    """Return the connected components containing `people`, as sets of person ids."""
    adjacency = undirected_adjacency(links)
    unvisited = set(people)
    components = []
    while unvisited:
        components.append(set(degrees(adjacency, min(unvisited))))
        unvisited -= components[-1]
    return components


def find_articulation_people(links):
    adjacency = undirected_adjacency(links)
    articulation_points = []
    for person in distinct_people(links):
        reachable = set(degrees(adjacency, person)) - {person}
        sizes = [
            len(component)
            for component in groups(
                [link for link in links if link[1] != person], reachable
            )
        ]
        if len(sizes) > 1:
            articulation_points.append((person, len(sizes), sum(sizes) - max(sizes)))
    return articulation_points


def betweenness(links):
    adjacency = undirected_adjacency(links)
    people = distinct_people(links)
    centrality = Counter()
    for source in people:
        for target, paths in all_shortest_chains(adjacency, source).items():
            for path in paths if is_person(target) else []:
                centrality.update(dict.fromkeys(path[2:-1:2], 1 / len(paths)))
    return {
        person: centrality[person] / (len(people) - 1) / (len(people) - 2)
        for person in people
    }


def shared_titles(links):
    """Count the titles each person shares with each collaborator."""
    shared_counts = defaultdict(Counter)
    for cast in directed_adjacency(links).values():
        for person_a, person_b in combinations(cast, 2):
            shared_counts[person_a][person_b] += 1
            shared_counts[person_b][person_a] += 1
    return shared_counts
