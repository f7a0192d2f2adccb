"""Table loads, total order over files, products bought together, and jobs on real folders."""

from __future__ import annotations

import collections
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import ODD, SMALL
from loomkit.operators import relational
from loomkit.plans import corpus, folders, merges, orders, traffic
from loomkit.sinks.fs import list_names
from loomkit.sources.files import list_files, list_tree, pack_files, read_delimited


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("tables_dir", [ODD, SMALL])
def test_log_table_holds_each_valid_line_once(spark, tables_dir, scratch):
    out = str(scratch / "log")
    want, bad = {}, set()
    for r in table(tables_dir, "traffic_log"):
        reason, phone, up, down, fields = brute.traffic_parse(r["line"])
        if reason:
            bad.add(r["log_id"])
        else:
            ip, domain = fields[2:4] if len(fields) >= 7 else ("", "")
            day = r["event_time"] and r["event_time"].date()
            want[r["log_id"]] = (day, phone, ip, domain, up, down, fields[-1])
    got = traffic.traffic_log_load(spark, tables_dir, out).drop("event_time").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    aside = [r["log_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()]
    assert sorted(aside) == sorted(bad)
    days = {n for n in list_names(spark, f"{out}/rows") if n.startswith("day=")}
    assert len(days) == len({v[0] for v in want.values()})
    with pytest.raises(FileExistsError):
        traffic.traffic_log_load(spark, tables_dir, out)


@pytest.mark.parametrize("tables_dir,n", [(ODD, 3), (SMALL, 5)])
def test_files_follow_one_order_by_total(spark, tables_dir, n):
    totals = collections.defaultdict(lambda: [0, 0])
    for r in table(tables_dir, "traffic_log"):
        reason, phone, up, down, _ = brute.traffic_parse(r["line"])
        if not reason:
            totals[phone][0] += up
            totals[phone][1] += down
    want = sorted(((p, u, d, u + d) for p, (u, d) in totals.items()), key=lambda t: (-t[3], t[0].encode()))
    got = sorted(traffic.traffic_totals_by_flow_files(spark, tables_dir, n).collect(), key=lambda r: r["rank"])
    assert [tuple(r[:4]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    files = [r["file"] for r in got]
    assert files == sorted(files) and set(files) == set(range(n))


@pytest.mark.parametrize("tables_dir", [ODD, SMALL])
def test_partners_are_counted_once_per_order(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(orders, "PRODUCTS_PER_BLOCK", 3)
    contents = collections.defaultdict(set)
    for r in table(tables_dir, "order_lines"):
        if r["product_id"] is not None:
            contents[r["order_id"]].add(r["product_id"])
    counts = collections.defaultdict(collections.Counter)
    for products in contents.values():
        for a, b in itertools.permutations(products, 2):
            counts[a][b] += 1
    want = set()
    for a, partners in counts.items():
        best = sorted(partners.items(), key=lambda t: (-t[1], t[0].encode()))[:2]
        want |= {(a, i + 1, b, n) for i, (b, n) in enumerate(best)}
    got = [tuple(r) for r in orders.products_bought_together(spark, tables_dir, k=2).collect()]
    assert set(got) == want and len(got) == len(want)


def list_edges(line: str | None) -> set[tuple[str, str]] | None:
    """Edges of one friend-list line; None for a line that cannot be parsed."""
    if line is None or not line.strip(" "):
        return set()
    person, colon, friends = line.partition(":")
    person = person.strip(" ")
    if not colon or not person:
        return None
    return {(person, f.strip(" ")) for f in friends.split(",")} - {(person, ""), (person, person)}


@pytest.mark.parametrize("tables_dir", [ODD, SMALL])
def test_stored_edges_equal_all_lines_parsed_at_once(spark, tables_dir, scratch):
    want, bad = set(), set()
    for name, key in (("friend_lists", "list_id"), ("friend_list_updates", "update_id")):
        for r in table(tables_dir, name):
            found = list_edges(r["line"])
            if found is None:
                bad.add((name, r[key], r["line"]))
            else:
                want |= found
    root = str(scratch / "edges")
    for _ in range(2):
        got = [tuple(r) for r in merges.friend_lists_merge(spark, tables_dir, root).select("person", "friend").collect()]
        assert set(got) == want and len(got) == len(want)
    assert {tuple(r) for r in merges.edge_store(spark, root).seen_ids().select("source", "id", "line").collect()} == bad


@pytest.fixture()
def real_folder(scratch):
    root = scratch / "words"
    (root / "deep" / "er").mkdir(parents=True)
    for i in range(9):
        (root / f"f{i}.txt").write_bytes(b"\xef\xbb\xbfone two\r\none\xff\n" if i else b"")
    (root / "_hidden").write_bytes(b"left out")
    (root / "deep" / "a b%20.txt").write_bytes(b"below")
    (root / "deep" / "er" / ".dot").write_bytes(b"123")
    return str(root)


def test_small_files_share_splits(spark, real_folder):
    got = folders.word_count_small_files(spark, real_folder).collect()
    assert {(r["word"], r["n"]) for r in got} == {("one", 8), ("two", 8), ("one\ufffd", 8)}
    assert {r["n_splits"] for r in got} == {1}


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_folder_summary_counts_hidden_and_empty_files(spark, real_folder, scheme):
    got = {tuple(r) for r in folders.folder_listing_summary(spark, scheme + real_folder).collect()}
    want = {(f"f{i}.txt", True, 1, 17 if i else 0) for i in range(9)}
    assert got == want | {("_hidden", True, 1, 8), ("deep", False, 2, 8)}


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_names_that_look_encoded_are_listed_as_they_are(spark, scratch, scheme):
    # Made-up names: "p%20q" must not be taken for "p q", which is there too.
    names = ["a b/x", "c#d/e?f/y", "p%20q/z", "p q/zz", "p%20q/%/deep", "+&=/ü"]
    for name in names:
        file = scratch / "top dir" / name if not scheme else scratch / "top" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(name)
    root = f"{scheme}{scratch}/" + ("top" if scheme else "top dir")
    got = {r["path"]: r["length"] for r in list_tree(spark, root + "/").collect()}
    assert got == {f"{root}/{name}": len(name.encode()) for name in names}
    summary = {tuple(r) for r in folders.folder_listing_summary(spark, root).collect()}
    assert {r[0] for r in summary} == {n.split("/")[0] for n in names} and ("p%20q", False, 2, 19) in summary


def test_packed_files_hold_each_visible_file_once(spark, real_folder):
    packed = pack_files(spark, real_folder)
    assert packed.columns == ["path", "content", "n_bytes"]
    got = {r["path"].rpartition("/")[2]: (bytes(r["content"]), r["n_bytes"]) for r in packed.collect()}
    full = b"\xef\xbb\xbfone two\r\none\xff\n"
    assert {n: v for n, v in got.items() if n.startswith("f")} == {f"f{i}.txt": (full if i else b"", 17 if i else 0) for i in range(9)}
    assert len(got) == 10 and (b"below", 5) in got.values()
    listed = {(r["path"], r["name"], r["length"]) for r in list_files(spark, real_folder).collect()}
    assert listed == {(r["path"], r["path"].rpartition("/")[2], r["n_bytes"]) for r in packed.collect()} and len(listed) == 10


@pytest.mark.parametrize("columns", [["name"], ["id"], []])
def test_strict_reading_fails_on_a_bad_row_whatever_is_read(spark, scratch, columns):
    (scratch / "good.tsv").write_text('1\t"a\n2\tb\n')
    (scratch / "bad.tsv").write_text("1\ta\nx\tb\n")
    good = read_delimited(spark, str(scratch / "good.tsv"), "id int, name string")
    assert [tuple(r) for r in good.collect()] == [(1, '"a'), (2, "b")] and good.count() == 2
    bad = read_delimited(spark, str(scratch / "bad.tsv"), "id int, name string")
    with pytest.raises(Exception, match="malformed row"):
        bad.select(columns).collect() if columns else bad.count()


def test_compacted_lines_keep_a_leading_feff_in_many_files(spark, scratch):
    # Made up for the test: every line starts with U+FEFF, after the file's own byte-order mark.
    lines = [f"\ufeffline {i}" for i in range(40)]
    content = bytearray(("\ufeff" + "\r\n".join(lines)).encode())
    files = spark.createDataFrame([("/corpus/lines/a.txt", None, content)], "path string, modified timestamp, content binary")
    files.write.parquet(str(scratch / "text_files.parquet"))
    got = corpus.compact_small_files(spark, str(scratch), out_dir=str(scratch / "out"), target_bytes=100).collect()
    assert {(r["line"], r["n"]) for r in got} == {(line, 1) for line in lines}
    assert len([n for n in list_names(spark, str(scratch / "out")) if n.startswith("part-")]) > 3


def test_the_pairs_of_a_large_order_are_dealt_by_their_number(spark, scratch, monkeypatch):
    """An order of 60 products has 1,770 pairs, for 18 tasks of 100."""
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 100)
    lines = spark.range(60).select(F.lit("o").alias("order_id"), F.format_string("p%02d", "id").alias("product_id"))
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    found = orders.products_bought_together(spark, str(scratch), k=3)
    assert found.rdd.getNumPartitions() >= 18
    assert found.filter("n_orders = 1").count() == 60 * 3
