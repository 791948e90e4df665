"""Reference implementation of connected components using union-find."""


def least_ids(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
