"""Daily merges into stored totals, and the streaming jobs across restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import SMALL, rows, same_rows
from loomkit.plans import corpus as C
from loomkit.plans import merges as M
from loomkit.plans import traffic as TR
from loomkit.sinks import fs
from loomkit.sinks.store import TotalsStore
from loomkit.sources import corpus
from loomkit.sources.tables import read_table


def test_store_sums_maxes_and_skips_reruns(spark, scratch):
    store = TotalsStore(spark, str(scratch / "s"), ["k"], {"n": "sum", "t": "max"}, compact_every=2)
    day1 = spark.createDataFrame([("a", 1, 5), ("b", None, 1)], "k string, n long, t long")
    day2 = spark.createDataFrame([("a", 2, 3), ("c", 4, 9)], "k string, n long, t long")
    assert store.merge("d1", day1)
    assert not store.merge("d1", day2)
    assert store.merge("d2", day2)
    assert store.merge("d3", spark.createDataFrame([("b", 7, 0)], "k string, n long, t long"))
    expected = [("a", 3, 5), ("b", 7, 1), ("c", 4, 9)]
    assert same_rows(rows(store.current()), expected)
    reopened = TotalsStore(spark, str(scratch / "s"), ["k"], {"n": "sum", "t": "max"})
    assert same_rows(rows(reopened.current()), expected)
    assert any(c["kind"] == "snapshot" for c in reopened.commits())


def test_seen_ids_are_gathered_by_snapshots(spark, scratch):
    root = str(scratch / "s")
    store = TotalsStore(spark, root, ["k"], {"n": "sum"}, compact_every=2)
    for day in range(1, 8):
        ids = spark.createDataFrame([(day,), (100 + day,)], "line_id long")
        assert store.merge(f"d{day}", spark.createDataFrame([("a", 2)], "k string, n long"), seen=ids)
        assert len(store._live_seen()) <= 3
    expected = sorted([(d,) for d in range(1, 8)] + [(100 + d,) for d in range(1, 8)])
    assert sorted(rows(store.seen_ids())) == expected
    reopened = TotalsStore(spark, root, ["k"], {"n": "sum"}, compact_every=2)
    assert sorted(rows(reopened.seen_ids())) == expected
    assert rows(reopened.current()) == [("a", 14)]


def test_opening_a_store_reads_the_log_from_the_last_snapshot(spark, scratch, monkeypatch):
    root = str(scratch / "s")
    store = TotalsStore(spark, root, ["k"], {"n": "sum"}, compact_every=3)
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    for i in range(17):
        assert store.merge(f"b{i:03d}", one, seen=spark.createDataFrame([(i,)], "id long"))
    read = []
    whole = fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda spark, path: read.append(path) or whole(spark, path))
    reopened = TotalsStore(spark, root, ["k"], {"n": "sum"})
    assert rows(reopened.current()) == [("a", 17)] and len(read) <= 4
    assert reopened.batches() == {f"b{i:03d}" for i in range(17)} and not reopened.merge("b000", one)
    assert sorted(rows(reopened.seen_ids())) == [(i,) for i in range(17)]


def test_replaced_folders_go_after_another_snapshot(spark, scratch):
    root = scratch / "s"
    store = TotalsStore(spark, str(root), ["k"], {"n": "sum"}, compact_every=3)
    root.mkdir()
    (root / "delta-of-another-program").mkdir()
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    earlier = None
    for i in range(30):
        store.merge(f"b{i:03d}", one)
        if earlier is not None:
            assert rows(earlier) == [("a", i)]  # still readable after the next merge, snapshot or not
        earlier = store.current()
    assert len([n for n in root.iterdir() if n.name != "_commits"]) <= 10
    assert (root / "delta-of-another-program").exists()


def test_uncommitted_delta_is_invisible(spark, scratch):
    root = str(scratch / "s")
    store = TotalsStore(spark, root, ["k"], {"n": "sum"})
    store.merge("d1", spark.createDataFrame([("a", 1)], "k string, n long"))
    # A delta folder written by a merge that died before its commit.
    spark.createDataFrame([("a", 100)], "k string, n long").write.parquet(f"{root}/delta-orphan")
    assert rows(TotalsStore(spark, root, ["k"], {"n": "sum"}).current()) == [("a", 1)]


def test_daily_merges_equal_batch_results(spark, scratch):
    store_dir = str(scratch / "traffic")
    merged = M.traffic_totals_merge(spark, SMALL, store_dir=store_dir)
    assert same_rows(rows(merged), rows(TR.phone_totals(spark, SMALL)))
    log = read_table(spark, SMALL, "traffic_log")
    store = M.traffic_store(spark, store_dir)
    first_day = M.days_of(log, "ingest_time")[0]
    assert not M.merge_traffic_day(log, store, first_day)
    assert same_rows(rows(M.traffic_totals_merge(spark, SMALL, store_dir=store_dir)), rows(merged))
    words = M.word_count_incremental(spark, SMALL, store_dir=str(scratch / "words"))
    assert same_rows(rows(words), rows(C.folder_word_counts(spark, SMALL)))
    orders = M.order_totals_merge(spark, SMALL, store_dir=str(scratch / "orders"))
    lines = read_table(spark, SMALL, "order_lines").dropDuplicates(["line_id"])
    expected = lines.groupBy("order_id").agg(
        F.count(F.lit(1)), F.sum("quantity").cast("bigint"), F.sum("amount"), F.max("entered_at")
    )
    assert same_rows(rows(orders), rows(expected))


def test_line_redelivered_on_a_later_day_counts_once(spark, scratch):
    store = M.order_store(spark, str(scratch / "o"))
    schema = "line_id long, order_id string, product_id string, quantity int, amount decimal(10,1), entered_at timestamp"
    t1 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [(1, "o1", "p", 2, None, t1), (1, "o1", "p", 2, None, t2), (2, "o1", None, None, None, t2)], schema
    )
    M.merge_orders_day(lines, store, t1.date())
    M.merge_orders_day(lines, store, t2.date())
    got = store.current().collect()
    assert [(r["order_id"], r["n_lines"], r["quantity"], r["amount"]) for r in got] == [("o1", 2, 2, None)]


def test_replay_equals_daily_runs(spark, scratch):
    schema = "line_id long, order_id string, product_id string, quantity int, amount decimal(10,1), entered_at timestamp"
    t = [dt.datetime(2026, 3, d, 10, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    # Made-up lines: line 1 arrives again on a later day, line 3 twice on one day.
    lines = spark.createDataFrame(
        [
            (1, "o1", "p", 2, None, t[0]),
            (1, "o1", "p", 2, None, t[2]),
            (2, "o1", None, None, Decimal("1.5"), t[1]),
            (3, "o2", "q", 1, Decimal("2.0"), t[1]),
            (3, "o2", "q", 1, Decimal("2.0"), t[1]),
            (4, "o2", "q", None, None, t[2]),
        ],
        schema,
    )
    tables = str(scratch / "tables")
    lines.write.parquet(f"{tables}/order_lines.parquet")
    replayed = rows(M.order_totals_merge(spark, tables, store_dir=str(scratch / "replay")))
    daily = M.order_store(spark, str(scratch / "daily"))
    for day in M.days_of(lines, "entered_at"):
        M.merge_orders_day(lines, daily, day)
    assert same_rows(replayed, rows(daily.current()))
    by_order = {r[0]: r[1:4] for r in replayed}
    assert by_order["o1"][:2] == (2, 2) and by_order["o2"][:2] == (2, 1)
    store = M.order_store(spark, str(scratch / "replay"))
    assert sorted(rows(store.seen_ids())) == [(1,), (2,), (3,), (4,)]


def test_word_replay_counts_a_path_on_its_first_day_only(spark, scratch):
    t = [dt.datetime(2026, 3, d, 10, tzinfo=dt.timezone.utc) for d in (1, 2)]
    # Made-up files: path a is delivered again on day 2 with new text.
    files = spark.createDataFrame(
        [
            ("/corpus/words/a", t[0], bytearray(b"x y\n")),
            ("/corpus/words/a", t[1], bytearray(b"z z\n")),
            ("/corpus/words/b", t[1], bytearray(b"x\r\n\n")),
            ("/corpus/words/.hidden", t[1], bytearray(b"q")),
        ],
        "path string, modified timestamp, content binary",
    )
    tables = str(scratch / "tables")
    files.write.parquet(f"{tables}/text_files.parquet")
    replayed = rows(M.word_count_incremental(spark, tables, store_dir=str(scratch / "replay")))
    daily = M.word_store(spark, str(scratch / "daily"))
    visible = corpus.folder_files(files, M.WORDS_FOLDER)
    for day in M.days_of(visible, "modified"):
        M.merge_words_day(visible, daily, day)
    assert same_rows(replayed, rows(daily.current()))
    assert same_rows(replayed, [("x", 2), ("y", 1), ("", 1)])


def _stage(df, landing, n_chunks, col):
    """Writes the rows as n_chunks Parquet folders in ``col`` order, one after another."""
    bounds = df.select(F.ntile(n_chunks).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(col)).alias("chunk"), "*")
    for i in range(1, n_chunks + 1):
        bounds.filter(F.col("chunk") == i).drop("chunk").coalesce(1).write.parquet(f"{landing}/c{i:03d}")
