"""Transitive closure against breadth-first search from every node."""

from __future__ import annotations

import random
from collections import deque

import pytest

from relata.operators.hierarchy import transitive_closure


def _bfs_closure(edges):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = set()
    for start in parents:
        seen, queue = {start: 0}, deque([start])
        while queue:
            n = queue.popleft()
            for p in parents.get(n, ()):
                if p not in seen:
                    seen[p] = seen[n] + 1
                    queue.append(p)
        out |= {(start, a, d) for a, d in seen.items() if a != start}
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closure_matches_bfs_on_graphs_with_cycles(spark, seed):
    rng = random.Random(seed)
    nodes = 40
    # A long chain (many doubling rounds), random extra edges that make
    # shortcuts and cycles, self-loops and repeated edges.
    edges = [(i, i + 1) for i in range(nodes - 1)]
    edges += [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(25)]
    edges += [(5, 5), (7, 8), (7, 8)]
    df = spark.createDataFrame(edges, "child int, parent int")
    got = {tuple(r) for r in transitive_closure(df).collect()}
    assert got == _bfs_closure(edges)


def test_closure_of_a_tree_counts_levels(spark):
    # A binary tree: node n reports to n // 2, the root 1 to nobody.
    edges = [(n, n // 2) for n in range(2, 64)]
    df = spark.createDataFrame(edges, "child int, parent int")
    got = {tuple(r) for r in transitive_closure(df).collect()}
    assert got == _bfs_closure(edges)
    assert (63, 1, 5) in got


def test_closure_of_no_edges_is_empty(spark):
    df = spark.createDataFrame([], "child int, parent int")
    assert transitive_closure(df).count() == 0
