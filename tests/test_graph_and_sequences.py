"""Graph, sequence and relaxed-match jobs against brute-force Python versions."""

import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import norm, rows_of, same_bag
from encore.operators import graph, lifecycle
from encore.plans import usage_jobs
from encore.sources import tables


def _norm(s):
    return unicodedata.normalize("NFC", s).strip().lower()


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


def test_connected_components_match_union_find(spark):
    edges = [(f"n{i}", f"h{i // 3}") for i in range(30)] + [("n2", "h5"), ("n29", "h0"), ("x", "hx")]
    got = dict(rows_of(graph.connected_components(spark.createDataFrame(edges, "node string, hub string"))))
    uf = UnionFind()
    by_hub = defaultdict(list)
    for n, h in edges:
        by_hub[h].append(n)
        uf.find(n)
    for ns in by_hub.values():
        for n in ns[1:]:
            uf.union(ns[0], n)
    assert got == {n: uf.find(n) for n, _ in edges}


def test_a_long_chain_is_one_group(spark):
    links = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert set(rows_of(graph.linked_groups(links))) == {(i, 0) for i in range(401)}


def test_pagerank_says_when_it_has_not_converged(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        graph.pagerank(edges, max_iterations=2)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0)]
    ranks = graph.pagerank(spark.createDataFrame(edges, "src string, dst string, weight double"))
    got = {r["node"]: r["rank"] for r in ranks.collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[ix[d], ix[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node in nodes:
        assert got[node] == pytest.approx(r[ix[node]], abs=1e-9)


def _plays_in_order(log_rows):
    by = {}
    for r in log_rows:
        if r["page"] == "NextSong" and r["artist"] is not None and r["song"] is not None:
            by.setdefault((r["sessionId"], r["itemInSession"]), (r["artist"], r["song"]))
    sessions = defaultdict(list)
    for (s, i), t in by.items():
        sessions[s].append((i, t))
    return {s: [t for _, t in sorted(v)] for s, v in sessions.items()}


def test_user_level_history_matches_python(spark, sf01):
    log = tables.listen_events(spark, sf01)
    rows = sorted(
        ((r["userId"], r["ts"], r["level"]) for r in log.collect()
         if r["userId"] and r["ts"] is not None and r["level"] is not None),
        key=lambda x: (x[0], x[1], x[2]),
    )
    runs = []
    for u, ts, lvl in rows:
        if runs and runs[-1][0] == u and runs[-1][1] == lvl:
            runs[-1][3] += 1
        else:
            runs.append([u, lvl, ts, 1])
    want = []
    for i, (u, lvl, start, n) in enumerate(runs):
        nxt = runs[i + 1][2] if i + 1 < len(runs) and runs[i + 1][0] == u else None
        want.append((u, lvl, start, nxt, n))
    got = lifecycle.user_level_history(log).select(
        "userId", "level", F.unix_millis("valid_from"), F.unix_millis("valid_to"), "events")
    assert same_bag(rows_of(got), want)


def test_relaxed_matching_matches_python(spark, sf01):
    log = tables.listen_events(spark, sf01)
    cat = [r for r in tables.song_files(spark, sf01).collect()
           if r["artist_name"] is not None and r["title"] is not None and r["duration"] is not None]
    index = defaultdict(list)
    for r in cat:
        index[(_norm(r["artist_name"]), _norm(r["title"]))].append(r)
    tracks = {(r["artist"], r["song"], r["length"]) for r in log.collect()
              if r["artist"] is not None and r["song"] is not None and r["length"] is not None}
    want = []
    for a, s, l in tracks:
        exact = {r["song_id"] for r in cat if r["artist_name"] == a and r["title"] == s and r["duration"] == l} - {None}
        relaxed = {r["song_id"] for r in index[(_norm(a), _norm(s))] if abs(r["duration"] - l) <= 0.001} - {None}
        want.append((a, s, norm(l), len(exact), len(relaxed)))
    got = rows_of(usage_jobs.catalog_match_relaxed(spark, sf01))
    assert same_bag(got, want)
    assert all(r[4] >= r[3] for r in got)
