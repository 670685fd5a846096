"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as flat lists to fit in a DataFrame row."""

from collections.abc import Iterator

import numpy as np

_UINT64_MASK = 2**64 - 1


def build_tree(fingerprints: list[int]) -> list[int]:
    """Insert distinct fingerprints in order and return their parent indices. The first is the root, with parent -1.

    A node has at most one child per Hamming distance, so edge keys can be recovered from the parent indices.
    """
    children: list[dict[int, int]] = [{} for _ in fingerprints]
    parents = [-1] * len(fingerprints)
    for node in range(1, len(fingerprints)):
        child = 0
        while child != node:
            parents[node] = child
            distance = (
                (fingerprints[node] ^ fingerprints[child]) & _UINT64_MASK
            ).bit_count()
            child = children[child].setdefault(distance, node)
    return parents


def search_tree(
    nodes: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node within ``radius`` of at least one query, with the indices of the matching queries.

    All queries share one traversal. By the triangle inequality, a query at distance ``d`` from a node
    only needs to follow edges with keys from ``d - radius`` to ``d + radius``.
    """
    nodes, queries = nodes.view(np.uint64), queries.view(np.uint64)
    edge_keys = np.bitwise_count(nodes ^ nodes[parents]).tolist()
    children: list[dict[int, int]] = [{} for _ in nodes]
    for node, parent in enumerate(parents.tolist()[1:], 1):
        children[parent][edge_keys[node]] = node

    stack = [(0, np.arange(len(queries)))]
    while stack:
        node, query_indices = stack.pop()
        distances = np.bitwise_count(queries[query_indices] ^ nodes[node]).view(np.int8)
        if len(matches := query_indices[distances <= radius]):
            yield node, matches
        for edge_key, child in children[node].items():
            if len(candidates := query_indices[abs(distances - edge_key) <= radius]):
                stack.append((child, candidates))
