"""Graph jobs against plain Python versions on small built graphs."""

from collections import deque

import numpy as np

from stablewatch.operators.lookup import materialize
from stablewatch.plans import network as N

EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "a"), ("b", "a"), ("hub", "a"), ("hub", "b"), ("hub", "c"), ("c", "hub")]


def test_hop_distance_matches_bfs(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    seeds = spark.createDataFrame([("a",), ("zzz",)], "address string")
    got = {r.address: r.hops for r in N.hop_distance(edges, seeds).collect()}
    adj = {}
    for s, d in EDGES:
        adj.setdefault(s, []).append(d)
    dist = {"a": 0, "zzz": 0}
    q = deque(["a", "zzz"])
    while q:
        u = q.popleft()
        for v in adj.get(u, []):
            if v not in dist and dist[u] < 3:
                dist[v] = dist[u] + 1
                q.append(v)
    assert got == dist


def test_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.address: r.score for r in N.pagerank(edges, tol=1e-12).collect()}
    nodes = sorted({n for e in EDGES for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {u: [d for s, d in EDGES if s == u] for u in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nr = np.full(n, 0.15 / n)
        dangling = sum(r[idx[u]] for u in nodes if not out[u])
        nr += 0.85 * dangling / n
        for u in nodes:
            for v in out[u]:
                nr[idx[v]] += 0.85 * r[idx[u]] / len(out[u])
        r = nr
    for u in nodes:
        assert abs(got[u] - r[idx[u]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rounds_of_pagerank_pass_on_numbers_only(spark, monkeypatch):
    """Addresses would be shuffled and written again in every round."""
    kept = []
    monkeypatch.setattr(N, "_checkpoint", lambda df: kept.append(df.dtypes) or materialize(df))
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    assert {r.address for r in N.pagerank(edges, tol=0.1).collect()} == {"a", "b", "c"}
    assert len(kept) > 2 and not [column for table in kept[1:] for column in table if column[1] == "string"]
