"""Graph algorithms against plain-Python brute force on a small random graph."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from citeflow.operators import graph as G


def _make_edges():
    rnd = random.Random(7)
    edges = set()
    # Mostly older-cited-by-newer, one hot node, a few cycles and isolated pairs.
    for c in range(10, 60):
        for _ in range(rnd.randint(1, 5)):
            edges.add((c, rnd.randint(1, c - 1)))
        edges.add((c, 3))
    edges |= {(5, 40), (40, 41), (41, 5), (70, 71), (71, 70), (80, 81), (90, 91)}
    return sorted(edges)


EDGES = _make_edges()


@pytest.fixture(scope="module")
def g(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint")


def _nodes():
    return sorted({x for e in EDGES for x in e})


def test_pagerank(g):
    nodes = _nodes()
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for s, d in EDGES:
        out[s].append(d)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        nxt += 0.85 * dangling / n
        for s, ds in out.items():
            for d in ds:
                nxt[idx[d]] += 0.85 * r[idx[s]] / len(ds)
        r = nxt
    got = {row["patent"]: row["rank"] for row in G.pagerank(g).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-5 * r[idx[v]]


def test_pagerank_takes_no_more_rounds_on_more_patents(spark, monkeypatch):
    kept, keep = [], G._Rounds.keep
    monkeypatch.setattr(G._Rounds, "keep", lambda self, df: kept.append(1) or keep(self, df))
    rounds = []
    for pairs in (1, 1000):
        n = spark.range(pairs)
        ends = n.selectExpr("2 * id AS src", "2 * id + 1 AS dst").union(n.selectExpr("2 * id + 1", "2 * id"))
        ranks = G.pagerank(ends, damping=0.01).collect()
        assert all(r["rank"] == pytest.approx(0.5 / pairs, rel=1e-7) for r in ranks) and len(ranks) == 2 * pairs
        rounds.append(len(kept))
        kept.clear()
    assert rounds[0] == rounds[1]


def test_components(g):
    parent = {v: v for v in _nodes()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in EDGES:
        a, b = find(s), find(d)
        parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in _nodes():
        groups[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in groups.values() for v in m}
    got = {r["patent"]: (r["component"], r["size"]) for r in G.connected_components(g).collect()}
    assert got == want


def _sccs():
    adj = defaultdict(list)
    for s, d in EDGES:
        adj[s].append(d)
    index, low, stack, on, out = {}, {}, [], set(), []
    counter = itertools.count()

    def visit(v):
        index[v] = low[v] = next(counter)
        stack.append(v)
        on.add(v)
        for w in adj[v]:
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            comp = []
            while True:
                w = stack.pop()
                on.discard(w)
                comp.append(w)
                if w == v:
                    break
            out.append(comp)

    for v in _nodes():
        if v not in index:
            visit(v)
    return out


def test_strongly_connected(g):
    want = {v: (min(c), len(c)) for c in _sccs() if len(c) >= 2 for v in c}
    got = {r["patent"]: (r["component"], r["size"]) for r in G.strongly_connected(g).collect()}
    assert got == want and want


def test_core_numbers(g):
    adj = defaultdict(set)
    for s, d in EDGES:
        adj[s].add(d)
        adj[d].add(s)
    deg = {v: len(adj[v]) for v in adj}
    core, alive, k = {}, set(adj), 0
    while alive:
        k = max(k, min(deg[v] for v in alive))
        peel = [v for v in alive if deg[v] <= k]
        while peel:
            v = peel.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for w in adj[v]:
                if w in alive:
                    deg[w] -= 1
                    if deg[w] <= k:
                        peel.append(w)
    got = {r["patent"]: r["core"] for r in G.core_numbers(g).collect()}
    assert got == core


def test_chain_depth(spark):
    dag_edges = [(s, d) for s, d in EDGES if d < s]
    dag = spark.createDataFrame(dag_edges, "src bigint, dst bigint")
    out = defaultdict(list)
    for s, d in dag_edges:
        out[s].append(d)
    memo = {}

    def depth(v):
        if v not in memo:
            memo[v] = 1 + max(depth(w) for w in out[v]) if out[v] else 0
        return memo[v]

    want = {v: depth(v) for e in dag_edges for v in e}
    got = {r["patent"]: r["depth"] for r in G.chain_depth(dag).collect()}
    assert got == want


def test_forward_reach(g):
    citers = defaultdict(set)
    for s, d in EDGES:
        citers[d].add(s)
    want = {}
    for p in _nodes():
        seen, frontier = set(), {p}
        for _ in range(3):
            frontier = {q for x in frontier for q in citers[x]} - seen
            seen |= frontier
        seen.discard(p)
        if seen:
            want[p] = (len(citers[p]), len(seen))
    got = {r["patent"]: (r["direct"], r["reach"]) for r in G.forward_reach(g, 3).collect()}
    assert got == want


def _brute_overlap(key_of, item_of, t):
    sets = defaultdict(set)
    for e in EDGES:
        sets[key_of(e)].add(item_of(e))
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        n = len(sets[a] & sets[b])
        if n >= t:
            out[(a, b)] = n
    return out, sets


def test_hits_is_normalized(g):
    rows = G.hits(g).collect()
    assert abs(sum(r["hub"] for r in rows) - 1) < 1e-9
    assert abs(sum(r["authority"] for r in rows) - 1) < 1e-9
    top = max(rows, key=lambda r: r["authority"])
    assert top["patent"] == 3


def _random_dag(seed, n=60, most=4):
    rnd = random.Random(seed)
    return sorted({(u, rnd.randrange(max(0, u - 15), u)) for u in range(1, n) for _ in range(rnd.randint(0, most))})


@pytest.mark.parametrize("least_busy", [10_000, 2])
def test_main_path(spark, monkeypatch, least_busy):
    monkeypatch.setattr(G, "LEAST_BUSY", least_busy)
    edges = _random_dag(3)
    down, up = defaultdict(list), defaultdict(list)
    for u, v in edges:
        down[u].append(v)
        up[v].append(u)
    paths = []

    def walk(path):
        if not down[path[-1]]:
            paths.append(path)
        for v in down[path[-1]]:
            walk([*path, v])

    for u in list(down):
        if not up[u]:
            walk([u])
    count = defaultdict(int)
    for path in paths:
        for e in zip(path, path[1:]):
            count[e] += 1
    rows = G.main_path(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {(r["citing"], r["cited"]): r["n_paths"] for r in rows} == count and len(rows) == len(edges)
    marked = {r["citing"]: r["cited"] for r in rows if r["on_main_path"]}
    (start,) = set(marked) - set(marked.values())
    path = [start]
    while path[-1] in marked:
        path.append(marked[path[-1]])
    assert len(path) == len(marked) + 1 and path in paths
    assert sum(count[e] for e in zip(path, path[1:])) == max(sum(count[e] for e in zip(p, p[1:])) for p in paths)


def test_long_chains_meet_few_edges_again(spark, monkeypatch):
    monkeypatch.setattr(G, "PERIODS", 4)
    met, step = [], G.Sweep._step

    def counted(self, edges, *rest):
        met.append(edges.count())
        return step(self, edges, *rest)

    monkeypatch.setattr(G.Sweep, "_step", counted)
    edges = sorted({(u, u - 1) for u in range(1, 41)} | {(u, u // 2) for u in range(3, 41)})
    dag = spark.createDataFrame([(u, v, u, v) for u, v in edges], "src long, dst long, src_day int, dst_day int")
    assert {r["patent"]: r["depth"] for r in G.chain_depth(dag).collect()} == {u: u for u in range(41)}
    assert max(met) < len(edges) / 2


def test_main_path_across_periods(spark, monkeypatch):
    monkeypatch.setattr(G, "PERIODS", 2)
    dag = spark.createDataFrame([(u, v, u, v) for u, v in _random_dag(3, n=12)], "src long, dst long, src_day int, dst_day int")
    found, want = G.main_path(dag), G.main_path(dag.select("src", "dst"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_main_path_without_edges(spark):
    assert G.main_path(spark.createDataFrame([], "src long, dst long")).count() == 0
