"""Rare inputs that jobs must neither drop nor change. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loomkit.operators import graph
from loomkit.operators.relational import lookup_join
from loomkit.plans import corpus, traffic, urls
from loomkit.sinks import fs

LOG = "log_id long, source_file string, event_time timestamp, ingest_time timestamp, line string"
START = dt.datetime(2026, 3, 1)


def _log(spark, folder, lines):
    rows = [(i, "gw", START + dt.timedelta(hours=h), START, f"{i}\t{phone}\t1.2.3.4\texample.org\t{up}\t0\t200") for i, (phone, h, up) in enumerate(lines)]
    spark.createDataFrame(rows, LOG).write.parquet(f"{folder}/traffic_log.parquet")
    return str(folder)


def test_new_and_constant_phones_are_scored(spark, scratch):
    steady = [("constant", h, 5000) for h in range(72)]
    lines = steady + [("jumped", h, 5000 if h < 48 else 50_000_000) for h in range(72)] + [("new", 70, 90_000_000)]
    rows = {r["phone"]: r["is_anomaly"] for r in traffic.traffic_anomaly_phones(spark, _log(spark, scratch, lines)).collect()}
    assert rows == {"constant": False, "jumped": True, "new": True}


def test_totals_keep_a_carriage_return_and_refuse_an_existing_folder(spark, scratch):
    tables = _log(spark, scratch, [("13\r6", 0, 7), ("138", 1, 8)])
    got = traffic.traffic_totals_one_file(spark, tables, out_dir=f"{scratch}/out").collect()
    assert {(r["phone"], r["up_flow"]) for r in got} == {("13\r6", 7), ("138", 8)}
    (scratch / "used").mkdir()
    for job in (traffic.traffic_totals_one_file, traffic.traffic_totals_prefix_files):
        with pytest.raises(FileExistsError):
            job(spark, tables, out_dir=f"{scratch}/used")


def test_numeric_routes_and_empty_tables(spark, scratch):
    visits = spark.createDataFrame([(1, START, "http://a/x")], "visit_id long, visited_at timestamp, url string")
    for name, table in (("one", visits), ("none", visits.limit(0))):
        table.write.parquet(f"{scratch}/{name}/url_visits.parquet")
    job = urls.route_urls_to_folders
    assert [r["route"] for r in job(spark, f"{scratch}/one", rules=[("/x", "007")]).collect()] == ["007"]
    assert job(spark, f"{scratch}/none").collect() == []


def test_map_side_join_refuses_a_large_table(spark):
    ids = spark.range(100)
    with pytest.raises(ValueError, match="map-side"):
        lookup_join(ids, ids, "id", map_side=True, max_broadcast_bytes=10)


def test_blocks_of_listers_give_the_same_pairs(spark):
    edges = spark.createDataFrame([(f"p{i}", f) for i in range(12) for f in ("star", f"q{i % 3}")], "person string, friend string")
    whole = graph.shared_friend_rows(edges).select("a", "b", "friend").collect()
    split = graph.shared_friend_rows(edges, listers=2).select("a", "b", "friend").collect()
    assert sorted(whole) == sorted(split) and len(whole) == 66 + 3 * 6


@pytest.mark.parametrize(
    "links", [[(i, i + 1) for i in range(9)], [(i, 0) for i in range(1, 10)], [(i, (i + 1) % 10) for i in range(10)] + [(0, 5)]]
)
def test_rank_equals_the_direct_solution(spark, links):
    n = 10
    flow = np.zeros((n, n))
    for a, b in links:
        flow[b, a] = 1 / sum(x == a for x, _ in links)
    flow[:, flow.sum(axis=0) == 0] = 1 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in links], "person string, friend string")
    names = spark.createDataFrame([(str(i),) for i in range(n)], "person string")
    got = {int(r["person"]): r["rank"] for r in graph.pagerank(edges, names).collect()}
    assert all(abs(got[i] - expected[i]) <= 1e-6 * expected[i] for i in range(n))


def test_duplicate_files_are_grouped_without_their_contents(spark, scratch):
    rows = [("/a", START, bytearray(b"xy")), ("/b", START, bytearray(b"xy")), ("/c", START, bytearray(b"z"))]
    spark.createDataFrame(rows, "path string, modified timestamp, content binary").write.parquet(f"{scratch}/text_files.parquet")
    found = corpus.duplicate_text_files(spark, str(scratch))
    assert [(r["paths"], r["n_files"], r["n_bytes"]) for r in found.collect()] == [(["/a", "/b"], 2, 2)]


def test_small_files_are_never_replaced(spark, scratch):
    fs.create_text(spark, f"{scratch}/log/1.json", "first")
    with pytest.raises(Exception):
        fs.create_text(spark, f"{scratch}/log/1.json", "second")
    assert fs.read_text(spark, f"{scratch}/log/1.json") == "first"
