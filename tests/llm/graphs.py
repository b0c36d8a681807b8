"""Pure Python reference implementation of connected components."""

from collections import defaultdict


def smallest_reachable(nodes, edges):
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components
