"""Friend-graph jobs against plain-Python graph code on the odd friend lists."""

from __future__ import annotations

import collections
import itertools
from collections import deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import ODD
from loomkit.operators import graph, relational
from loomkit.plans import friends as FR


def _parse(tables_dir):
    lists = collections.defaultdict(set)
    names, bad = set(), []
    for r in pq.read_table(f"{tables_dir}/friend_lists.parquet").to_pylist():
        line = r["line"]
        if line.strip(" ") == "":
            continue
        if ":" not in line:
            bad.append(r["list_id"])
            continue
        person, rest = line.split(":", 1)
        person = person.strip(" ")
        if person == "":
            bad.append(r["list_id"])
            continue
        names.add(person)
        lists[person]
        for f in rest.split(","):
            f = f.strip(" ")
            if f:
                names.add(f)
                if f != person:
                    lists[person].add(f)
    return lists, names, bad


@pytest.fixture(scope="module")
def parsed():
    return _parse(ODD)


def test_edges_and_quarantine(spark, parsed, scratch):
    lists, _, bad = parsed
    got = FR.friend_edges(spark, ODD, out_dir=str(scratch / "edges")).collect()
    assert {(r["person"], r["friend"]) for r in got} == {(p, f) for p in lists for f in lists[p]}
    assert len(got) == len({(r["person"], r["friend"]) for r in got})
    q = spark.read.parquet(str(scratch / "edges" / "quarantine")).collect()
    assert sorted(r["list_id"] for r in q) == sorted(bad)


def test_pairs(spark, parsed):
    lists, _, _ = parsed
    edges = {(p, f) for p in lists for f in lists[p]}
    mutual = {(a, b) for a, b in edges if a < b and (b, a) in edges}
    assert {(r["a"], r["b"]) for r in FR.mutual_friend_pairs(spark, ODD).collect()} == mutual
    common = {}
    for a, b in itertools.combinations(sorted(lists), 2):
        c = lists[a] & lists[b]
        if c:
            common[(a, b)] = (sorted(c), len(c))
    got = {(r["a"], r["b"]): (list(r["common"]), r["n_common"]) for r in FR.common_friends(spark, ODD).collect()}
    assert got == common


def test_suggestions(spark, parsed):
    lists, _, _ = parsed
    expected = {}
    for p in lists:
        cands = []
        for q in lists:
            if q != p and q not in lists[p]:
                s = len(lists[p] & lists[q])
                if s:
                    cands.append((-s, q))
        for i, (s, q) in enumerate(sorted(cands)[:5]):
            expected[(p, i + 1)] = (q, -s)
    got = {(r["person"], r["rank"]): (r["suggestion"], r["shared"]) for r in FR.friend_suggestions(spark, ODD).collect()}
    assert got == expected


def test_degrees_triangles_components(spark, parsed):
    lists, names, _ = parsed
    edges = {(p, f) for p in lists for f in lists[p]}
    indeg = collections.Counter(f for _, f in edges)
    got = {r["person"]: (r["out_degree"], r["in_degree"]) for r in FR.friend_degree_stats(spark, ODD).collect()}
    assert got == {n: (len(lists.get(n, ())), indeg[n]) for n in names}
    adj = collections.defaultdict(set)
    for p, f in edges:
        adj[p].add(f)
        adj[f].add(p)
    tri = collections.Counter()
    for u in adj:
        for v in adj[u]:
            if v > u:
                for w in adj[u] & adj[v]:
                    if w > v:
                        tri[u] += 1
                        tri[v] += 1
                        tri[w] += 1
    got = {r["person"]: r["n_triangles"] for r in FR.friend_triangles(spark, ODD).collect()}
    assert got == {n: tri[n] for n in names}
    comp = {}
    for n in sorted(names):
        if n in comp:
            continue
        seen, stack = {n}, [n]
        while stack:
            for v in adj[stack.pop()]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for v in seen:
            comp[v] = (min(seen), len(seen))
    got = {r["person"]: (r["component"], r["size"]) for r in FR.friend_components(spark, ODD).collect()}
    assert got == comp


def test_rank_and_hops(spark, parsed):
    lists, names, _ = parsed
    edges = {(p, f) for p in lists for f in lists[p]}
    n = len(names)
    rank = {v: 1 / n for v in names}
    for _ in range(400):
        dangling = sum(rank[v] for v in names if not lists.get(v))
        new = {v: 0.15 / n + 0.85 * dangling / n for v in names}
        for p, f in edges:
            new[f] += 0.85 * rank[p] / len(lists[p])
        rank = new
    got = {r["person"]: r["rank"] for r in FR.friend_rank(spark, ODD).collect()}
    assert set(got) == names
    assert max(abs(got[v] - rank[v]) / rank[v] for v in names) < 1e-6
    hops = {"u_star01": 0}
    queue = deque(["u_star01"])
    while queue:
        u = queue.popleft()
        for v in lists.get(u, ()):
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    got = {r["person"]: r["hops"] for r in FR.friend_hops_from_star(spark, ODD).collect()}
    assert got == hops


def test_hops_from_unknown_start(spark):
    # Made-up friend lists for the test.
    lists = spark.createDataFrame([(1, "a:b"), (2, "b:c")], "list_id long, line string")
    got = graph.hops_from(graph.edges(lists), "zz").collect()
    assert [(r["person"], r["hops"]) for r in got] == [("zz", 0)]


def test_chain_components_converge(spark):
    # A long made-up chain, the worst case for label propagation.
    lines = [(i, f"n{i:04d}:n{i + 1:04d}") for i in range(200)]
    lists = spark.createDataFrame(lines, "list_id long, line string")
    got = graph.connected_components(graph.edges(lists), graph.nodes(lists)).collect()
    assert {r["component"] for r in got} == {"n0000"}
    assert {r["size"] for r in got} == {201}


def test_many_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    """A ring of 50,000 long names: all ranks are equal, and no round ships them to every task."""
    shipped = []
    monkeypatch.setattr(F, "broadcast", lambda df: shipped.append(df) or df)
    name = lambda i: F.concat(F.lit("n" * 100), i.cast("string"))
    ring = spark.range(50_000).select(name(F.col("id")).alias("person"), name((F.col("id") + 1) % 50_000).alias("friend"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    low, high, n = graph.pagerank(ring, ring.select("person")).agg(F.min("rank"), F.max("rank"), F.count("*")).first()
    assert n == 50_000 and abs(low * n - 1) < 1e-9 and abs(high * n - 1) < 1e-9
    assert not shipped
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    """60 persons who list one friend make 1,770 pairs, far more than their few rows suggest."""
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 100)
    e = spark.range(60).select(F.format_string("p%02d", "id").alias("person"), F.lit("star").alias("friend"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = graph.common_friends(e)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 60 * 59 // 2 and max(sizes) < 200
    assert graph.suggestions(e, 3).filter("shared = 1").count() == 60 * 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
