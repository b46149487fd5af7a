"""Brute-force reference implementation of connected components and node degrees."""

import itertools


def connected_components(ids, has_edge):
    """Return each node's component ID (the component's smallest non-null ID) and degree."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for x, y in itertools.combinations(range(len(ids)), 2):
        if has_edge(x, y):
            degrees[x] += 1
            degrees[y] += 1
            merged = components[x] | components[y]
            for member in merged:
                components[member] = merged
    ids_by_component = (
        [ids[node] for node in component if ids[node] is not None]
        for component in components
    )
    return [
        (min(member_ids, default=None), degree)
        for member_ids, degree in zip(ids_by_component, degrees, strict=True)
    ]
