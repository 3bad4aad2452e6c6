"""Single-machine reference implementations used to validate the distributed algorithms."""

from collections import Counter, defaultdict

import numpy as np

from tests.support.networks import group_by_key


def bfs_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def components(ids, edges):
    adjacency = group_by_key([*edges, *((b, a) for a, b in edges)])
    labels = {}
    for vertex in sorted(ids):
        if vertex not in labels:
            labels.update(dict.fromkeys(bfs_distances(adjacency, vertex), vertex))
    return labels


def strongly_connected_components(network):
    """Label each vertex with the smallest ID in its component, using Kosaraju's algorithm."""
    postorder, visited = [], set()
    for root in network.ids:
        stack = [(root, False)]
        while stack:
            vertex, is_finished = stack.pop()
            if is_finished:
                postorder.append(vertex)
            elif vertex not in visited:
                visited.add(vertex)
                stack += [
                    (vertex, True),
                    *((neighbor, False) for neighbor in network.followees[vertex]),
                ]
    labels = {}
    for root in reversed(postorder):
        if root not in labels:
            component, labels[root] = [root], root
            for vertex in component:
                unlabeled = [
                    neighbor
                    for neighbor in network.followers[vertex]
                    if neighbor not in labels
                ]
                labels.update(dict.fromkeys(unlabeled, root))
                component += unlabeled
            labels.update(dict.fromkeys(component, min(component)))
    return labels


def core_numbers(network):
    degrees = {vertex: len(network.neighbours[vertex]) for vertex in network.ids}
    cores = {}
    while degrees:
        k = min(degrees.values())
        queue = [vertex for vertex, degree in degrees.items() if degree == k]
        for vertex in queue:
            cores[vertex] = k
            del degrees[vertex]
            for neighbor in network.neighbours[vertex]:
                if neighbor in degrees:
                    degrees[neighbor] -= 1
                    if degrees[neighbor] == k:
                        queue.append(neighbor)
    return cores


def spanning_forest(edges):
    """Yield the edges of a minimum spanning forest, using Kruskal's algorithm."""
    parent = {}

    def find_root(vertex):
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for weight, a, b in sorted(
        (1 if w is None else w, *sorted(endpoints)) for *endpoints, w in edges
    ):
        if find_root(a) != find_root(b):
            parent[find_root(a)] = find_root(b)
            yield a, b, weight


def converged_ranks(ids, edges, restart):
    """Solve ``rank = restart + 0.85 * inflow`` iteratively and normalize the ranks to sum to 1."""
    index = {vertex: i for i, vertex in enumerate(ids)}
    src, dst = (
        np.array([index[edge[endpoint]] for edge in edges], dtype=int)
        for endpoint in (0, 1)
    )
    edge_weights = 0.85 / np.bincount(src, minlength=len(ids))[src]
    rank = restart_vector = np.array([float(vertex in restart) for vertex in index])
    for _ in range(150):
        rank = restart_vector + np.bincount(dst, rank[src] * edge_weights, len(ids))
    return dict(zip(index, rank / rank.sum()))


def hubs_and_authorities(network, iterations):
    def propagate_scores(scores, adjacency):
        sums = {
            vertex: sum(scores[neighbor] for neighbor in adjacency[vertex])
            for vertex in network.ids
        }
        total = sum(sums.values()) or 1.0
        return {vertex: value / total for vertex, value in sums.items()}

    hub = dict.fromkeys(network.ids, 1.0)
    for _ in range(iterations):
        authority = propagate_scores(hub, network.followers)
        hub = propagate_scores(authority, network.followees)
    return [(vertex, hub[vertex], authority[vertex]) for vertex in network.ids]


def cascade(network, seeds):
    adopted, step = {}, 0
    frontier = dict.fromkeys(seeds, 0)
    while frontier:
        adopted.update({vertex: (step, count) for vertex, count in frontier.items()})
        exposed = {
            v
            for vertex in frontier
            for v in network.followers[vertex]
            if v not in adopted
        }
        counts = {
            v: sum(followee in adopted for followee in network.followees[v])
            for v in exposed
        }
        frontier = {
            v: count
            for v, count in counts.items()
            if 3 * count >= len(network.followees[v])
        }
        step += 1
    return adopted


def neighborhood_sizes(network):
    """Count the other vertices that reach each vertex within 1, 2, 3, ... hops, until convergence."""
    bitsets = {vertex: 1 << i for i, vertex in enumerate(network.ids)}
    sizes = defaultdict(list)
    while True:
        next_bitsets = dict(bitsets)
        for src, dst in network.links:
            next_bitsets[dst] |= bitsets[src]
        for vertex, bitset in next_bitsets.items():
            sizes[vertex].append(bitset.bit_count() - 1)
        if next_bitsets == bitsets:
            return sizes
        bitsets = next_bitsets


def betweenness(network):
    """Compute normalized betweenness centrality by running Brandes' algorithm from every source."""
    totals = dict.fromkeys(network.ids, 0.0)
    for source in network.ids:
        depth = bfs_distances(network.followees, source)
        successors = {
            v: [w for w in network.followees[v] if depth[w] == depth[v] + 1]
            for v in depth
        }
        path_counts, dependency = Counter({source: 1}), Counter()
        for vertex in depth:
            for successor in successors[vertex]:
                path_counts[successor] += path_counts[vertex]
        for vertex in reversed(depth):
            dependency[vertex] = sum(
                path_counts[vertex] / path_counts[w] * (1 + dependency[w])
                for w in successors[vertex]
            )
            totals[vertex] += dependency[vertex] * (vertex != source)
    num_pairs = max(1, (len(totals) - 1) * (len(totals) - 2))
    return {vertex: total / num_pairs for vertex, total in totals.items()}


def modularity(network, community):
    total_degree = sum(map(len, network.neighbours.values()))
    volume, internal_degree = Counter(), 0
    for vertex, neighbors in network.neighbours.items():
        volume[community[vertex]] += len(neighbors)
        internal_degree += sum(
            community[neighbor] == community[vertex] for neighbor in neighbors
        )
    return internal_degree / total_degree - sum(
        (size / total_degree) ** 2 for size in volume.values()
    )


def area_under_curve(positives, negatives):
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)
