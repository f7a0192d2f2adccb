"""File-system listing, order and URL jobs against reference SQL."""

from __future__ import annotations

import pytest

from conftest import MEDIUM, ODD, SMALL, duck, rows, same_rows
from loomkit.operators.listing import directory_summary
from loomkit.plans import listing as L
from loomkit.plans import listing_sql as LS
from loomkit.plans import orders as O
from loomkit.plans import orders_sql as OS
from loomkit.plans import urls as U
from loomkit.plans import urls_sql as US
from loomkit.sources.files import list_files, read_delimited, read_lines

LISTING_CASES = [
    (LS.STORAGE_BY_OWNER_SQL, L.storage_by_owner),
    (LS.SMALL_FILES_BY_FOLDER_SQL, L.small_files_by_folder),
    (LS.NAMENODE_MEMORY_ESTIMATE_SQL, L.namenode_memory_estimate),
    (LS.INPUT_SPLIT_ESTIMATE_SQL, L.input_split_estimate),
    (LS.DIRECTORY_SIZE_ROLLUP_SQL, L.directory_size_rollup),
    (LS.FILE_LISTING_REPORT_SQL, L.file_listing_report),
    (LS.DIRECTORY_CHILDREN_SUMMARY_SQL, L.directory_children_summary),
]


@pytest.mark.parametrize("sql,fn", LISTING_CASES, ids=[fn.__name__ for _, fn in LISTING_CASES])
def test_listing_jobs_match_sql(spark, sql, fn):
    for tables_dir in (SMALL, ODD):
        assert same_rows(rows(fn(spark, tables_dir)), duck(sql, tables_dir, ["fs_listing"]))


def test_split_rule_edges(spark):
    from pyspark.sql import functions as F

    mib = 1024 * 1024
    s = 32 * mib
    cases = [
        ("a.txt", 0, s, 1),
        ("a.txt", 1, s, 1),
        ("a.txt", s, s, 1),
        ("a.txt", int(1.1 * s), s, 1),
        ("a.txt", int(1.1 * s) + 1, s, 2),
        ("a.txt", 2 * s, s, 2),
        ("a.txt", 10 * s, s, 10),
        ("a.txt", 10 * s + 1, s, 10),
        ("a.gz", 10 * s, s, 1),
        ("a.snappy", 10 * s, s, 1),
    ]

    def hadoop_rule(length, size):
        n, r = 0, length
        while r / size > 1.1:
            n += 1
            r -= size
        return n + (1 if r > 0 else 0) if length else 1

    df = spark.createDataFrame([(n, l, b) for n, l, b, _ in cases], "name string, length long, bs long")
    got = [r[0] for r in df.select(L.split_count(F.col("name"), F.col("length"), F.col("bs"))).collect()]
    assert got == [c[3] for c in cases]
    assert all(hadoop_rule(l, b) == c for (n, l, b, c) in cases if not n.endswith((".gz", ".snappy")))


ORDER_CASES = [
    (OS.ORDER_PRODUCT_NAMES_SQL, O.order_product_names),
    (OS.ORDER_PRODUCT_NAMES_SQL, O.order_product_names_map_side),
    (OS.TOP_AMOUNT_PER_ORDER_SQL, O.top_amount_per_order),
    (OS.TOP_LINES_PER_ORDER_SQL, O.top_lines_per_order),
    (OS.TOP_PRODUCT_NAME_PER_ORDER_SQL, O.top_product_name_per_order),
    (OS.ORDER_REVENUE_BY_PRODUCT_SQL, O.order_revenue_by_product),
    (OS.ORPHAN_ORDER_LINES_SQL, O.orphan_order_lines),
    (OS.ORDER_LINES_DEDUP_SQL, O.order_lines_dedup),
    (OS.PRODUCT_ID_CONFLICTS_SQL, O.product_id_conflicts),
]


@pytest.mark.parametrize("sql,fn", ORDER_CASES, ids=[fn.__name__ for _, fn in ORDER_CASES])
def test_order_jobs_match_sql(spark, sql, fn):
    for tables_dir in (ODD, SMALL):
        got = rows(fn(spark, tables_dir))
        expected = duck(sql, tables_dir, ["order_lines", "products"])
        got = [tuple(list(x) if isinstance(x, list) else x for x in r) for r in got]
        assert same_rows(got, expected)


def test_map_side_join_broadcasts_and_plain_join_equal(spark):
    plan = O.order_product_names_map_side(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Exchange hashpartitioning(product_id" not in plan


def test_top_lines_use_window_group_limit(spark):
    plan = O.top_lines_per_order(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "sql,fn", [(US.ROUTE_URLS_SQL, U.route_urls_to_folders), (US.URL_HOST_COUNTS_SQL, U.url_host_counts)]
)
def test_url_jobs_match_sql(spark, sql, fn):
    for tables_dir in (ODD, MEDIUM):
        assert same_rows(rows(fn(spark, tables_dir)), duck(sql, tables_dir, ["url_visits"]))


def test_route_folders_hold_only_their_route(spark, scratch):
    out = str(scratch / "routes")
    U.route_urls_to_folders(spark, SMALL, out_dir=out)
    import os

    folders = sorted(d for d in os.listdir(out) if d.startswith("route="))
    assert folders
    for d in folders:
        route = d.split("=", 1)[1]
        back = spark.read.parquet(f"{out}/{d}")
        routed = U.routed_urls(back.withColumn("visit_id", back["visit_id"]))
        assert routed.filter(routed["route"] != route).count() == 0


def test_real_file_sources(spark, scratch):
    root = scratch / "tree"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "one.txt").write_bytes(b"x y\r\nz")
    (root / "a" / "b" / "two.tsv").write_bytes(b"1\tann\t10\t100\n2\tbob\t20\t100\n")
    (root / "a" / "_hidden").write_bytes(b"nope")
    (root / "top.txt").write_bytes(b"\xef\xbb\xbfhi\n")
    listing = list_files(spark, str(root)).collect()
    names = sorted(r["name"] for r in listing)
    assert names == ["one.txt", "top.txt", "two.tsv"]
    inv = list_files(spark, str(root))
    summary = {r["name"]: (r["is_file"], r["n_files"], r["n_bytes"]) for r in directory_summary(
        inv, str(root)
    ).collect()}
    assert summary == {"a": (False, 2, 6 + 26), "top.txt": (True, 1, 6)}
    got = sorted(r["line"] for r in read_lines(spark, str(root / "a" / "one.txt")).collect())
    assert got == ["x y", "z"]
    typed = read_delimited(spark, str(root / "a" / "b"), "id int, name string, c3 int, c4 int").collect()
    assert sorted(tuple(r) for r in typed) == [(1, "ann", 10, 100), (2, "bob", 20, 100)]
