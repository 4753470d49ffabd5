"""Geography reports against equivalent SQL; network jobs against brute-force graph code."""

import os
from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from tarmac.operators import network


def _edges(folder):
    path = os.path.join(folder, "flight_records.parquet")
    return duckdb.sql(
        f"SELECT ORIGINAIRPORTCODE, DESTAIRPORTCODE, count(*) FROM read_parquet('{path}') "
        "WHERE ORIGINAIRPORTCODE IS NOT NULL AND DESTAIRPORTCODE IS NOT NULL GROUP BY 1, 2").fetchall()


def test_components_match_union_find(spark, odd_dir):
    edges = _edges(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d, _ in edges:
        a, b = find(o), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        for node in group:
            expected[node] = (min(group), len(group))
    got = {r.airport_code: (r.component, r.component_size)
           for r in network.airport_connected_components(spark, odd_dir).collect()}
    assert got == expected


def test_hops_match_bfs(spark, odd_dir):
    edges = _edges(odd_dir)
    counts = defaultdict(int)
    adj = defaultdict(set)
    for o, d, n in edges:
        counts[o] += n
        adj[o].add(d)
    hub = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    dist = {hub: 0}
    q = deque([hub])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    nodes = {o for o, _, _ in edges} | {d for _, d, _ in edges}
    got = {r.airport_code: (r.hops, r.hub) for r in network.hop_distance_from_hub(spark, odd_dir).collect()}
    assert got == {n: (dist.get(n), hub) for n in nodes}


def test_pagerank_matches_power_iteration(spark, sf_small):
    edges = _edges(sf_small)
    nodes = sorted({o for o, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    w = np.zeros((size, size))
    for o, d, n in edges:
        w[idx[o], idx[d]] += n
    out = w.sum(axis=1)
    r = np.full(size, 1.0 / size)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / size + 0.85 * contrib + 0.85 * dangling / size
    got = {row.airport_code: row.rank for row in network.route_graph_pagerank(spark, sf_small).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-9
