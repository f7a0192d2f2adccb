"""Order, listing and URL jobs against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import ODD, SMALL, rows
from loomkit.plans import listing, orders, urls


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def once(lines: list[dict]) -> list[dict]:
    return list({line["line_id"]: line for line in lines}.values())


def parent(path: str) -> str:
    return path.rsplit("/", 1)[0] or "/"


@pytest.fixture(params=[SMALL, ODD], ids=["small", "odd"])
def tables_dir(request) -> str:
    return request.param


def test_named_lines_keep_every_match_of_a_known_product(spark, tables_dir):
    names = defaultdict(list)
    for p in table(tables_dir, "products"):
        names[p["product_id"]].append(p["name"])
    expected = Counter(
        (o["line_id"], o["order_id"], o["product_id"], o["quantity"], name) for o in table(tables_dir, "order_lines") for name in names.get(o["product_id"], [])
    )
    assert Counter(rows(orders.order_product_names(spark, tables_dir))) == expected
    assert Counter(rows(orders.order_product_names_map_side(spark, tables_dir))) == expected


def test_dearest_lines_of_each_order(spark, tables_dir):
    by_order = defaultdict(list)
    for o in once(table(tables_dir, "order_lines")):
        if o["amount"] is not None:
            by_order[o["order_id"]].append((-o["amount"], o["product_id"] is None, o["product_id"] or "", o["line_id"]))
    top, first = set(), set()
    for order, lines in by_order.items():
        for rank, (amount, missing, product, line) in enumerate(sorted(lines)[:3], 1):
            top.add((order, rank, line, None if missing else product, -amount))
        amount, missing, product, _ = min(lines)
        first.add((order, None if missing else product, -amount))
    found = rows(orders.top_lines_per_order(spark, tables_dir))
    assert len(found) == len(top) and set(found) == top
    found = rows(orders.top_amount_per_order(spark, tables_dir))
    assert len(found) == len(first) and set(found) == first


def test_revenue_and_orphans(spark, tables_dir):
    known = {p["product_id"] for p in table(tables_dir, "products")}
    lines = once(table(tables_dir, "order_lines"))
    by_product = defaultdict(list)
    for o in lines:
        by_product[o["product_id"]].append(o)
    orphans = {
        (o["line_id"], o["order_id"], o["product_id"], "null_product" if o["product_id"] is None else "unknown_product")
        for o in lines
        if o["product_id"] not in known or o["product_id"] is None
    }
    by_product.pop(None, None)

    def total(own: list[dict], column: str):
        values = [o[column] for o in own if o[column] is not None]
        return sum(values) if values else None

    revenue = {(p, len(own), len({o["order_id"] for o in own}), total(own, "quantity"), total(own, "amount"), p in known) for p, own in by_product.items()}
    assert set(rows(orders.order_revenue_by_product(spark, tables_dir))) == revenue
    found = rows(orders.orphan_order_lines(spark, tables_dir))
    assert len(found) == len(orphans) and set(found) == orphans


def test_storage_and_folder_totals(spark, tables_dir):
    listed = table(tables_dir, "fs_listing")
    owners = defaultdict(lambda: [0, 0, 0, 0])
    folders = defaultdict(lambda: [0, 0])
    own_files = defaultdict(lambda: [0, 0, 0, 0])
    for f in listed:
        of = owners[f["owner"]]
        if f["is_dir"]:
            of[1] += 1
            continue
        size = f["length"]
        owners[f["owner"]] = [of[0] + 1, of[1], of[2] + size, of[3] + size * f["replication"]]
        small = size < 16 * 1024 * 1024
        n = own_files[parent(f["path"])]
        own_files[parent(f["path"])] = [n[0] + 1, n[1] + small, n[2] + small * size, n[3] + size]
        above = f["path"]
        while above != "/":
            above = parent(above)
            folders[above][0] += 1
            folders[above][1] += size
    assert {r[0]: list(r[1:]) for r in rows(listing.storage_by_owner(spark, tables_dir))} == owners
    assert {r[0]: list(r[1:]) for r in rows(listing.small_files_by_folder(spark, tables_dir))} == own_files
    found = {r["folder"]: (r["depth"], r["n_files"], r["n_bytes"]) for r in listing.directory_size_rollup(spark, tables_dir).collect()}
    assert found == {f: (0 if f == "/" else f.count("/"), *n) for f, n in folders.items()}


def test_children_of_a_folder(spark, tables_dir):
    children: dict[str, list] = {}
    for f in table(tables_dir, "fs_listing"):
        if f["path"].startswith("/user/"):
            name = f["path"].split("/")[2]
            is_file, n, size = children.get(name, [False, 0, 0])
            file = not f["is_dir"]
            children[name] = [is_file or (file and f["path"] == f"/user/{name}"), n + file, size + file * f["length"]]
    assert {r[0]: list(r[1:]) for r in rows(listing.directory_children_summary(spark, tables_dir))} == children


def test_hosts(spark, tables_dir):
    visits = {v["visit_id"]: v["url"] for v in table(tables_dir, "url_visits") if v["url"] is not None}
    hosts = defaultdict(list)
    for url in visits.values():
        url = url.strip(" \t")
        scheme, mark, rest = url.partition("://")
        plain = scheme[:1].isalpha() and all(c.isalnum() or c in "+.-" for c in scheme) and scheme.isascii()
        host = rest if mark and plain else url
        for end in "/?#:":
            host = host.split(end)[0]
        if host:
            hosts[host.lower()].append(url)
    assert set(rows(urls.url_host_counts(spark, tables_dir))) == {(h, len(own), len(set(own))) for h, own in hosts.items()}
