"""Lookup of endings and substrings in tables of rules, and the search jobs."""

from __future__ import annotations

import duckdb
import pytest

from conftest import ODD, SMALL, duck, rows, same_rows
from loomkit.operators import routing
from loomkit.operators.relational import estimated_bytes
from loomkit.operators.routing import longest_ending, mentions
from loomkit.plans import corpus as C
from loomkit.plans import listing, listing_sql, search, search_sql
from loomkit.sinks.workspace import materialize
from loomkit.sources import corpus


def test_the_longest_ending_after_a_dot_wins(spark):
    names = spark.createDataFrame([(n,) for n in ["a.b.test", "b.test", "ab.test", "x.a.b.test", "test", "", "a..c", "other", None]], "name string")
    rules = spark.createDataFrame([("b.test",), ("a.b.test",), ("c",), ("c",), (None,)], "rule string")
    found = dict(rows(longest_ending(names, "name", rules, "rule", "site")))
    expected = {"a.b.test": "a.b.test", "b.test": "b.test", "x.a.b.test": "a.b.test", "a..c": "c"}
    assert found == {n: expected.get(n) for n in ["a.b.test", "b.test", "ab.test", "x.a.b.test", "test", "", "a..c", "other", None]}


def test_mentions_equal_a_search_for_every_term(spark):
    texts = ["banana", "bandana", "an", "a", "", None, "ナナ🍌ナ", "nab", "a+b", "banana"]
    terms = ["an", "ana", "anan", "a", "ナ", "🍌", "dana", "zebra", "+", "", None, "banana!", "an"]
    found = mentions(spark.createDataFrame([(t,) for t in texts], "x string"), "x", spark.createDataFrame([(t,) for t in terms], "y string"), "y")
    assert sorted(rows(found)) == sorted({(x, y) for x in texts for y in terms if x and y and y in x})


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_search_jobs_agree_with_sql(spark, folder):
    con = duckdb.connect()
    for name, path in (("prose", C.WORDS_FOLDER), ("keys", C.KV_FOLDER)):
        con.register(name, corpus.file_lines(corpus.folder_files(C.text_files(spark, folder), path)).toArrow())
    rounded = lambda found: [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in found]
    for job, sql in (
        (search.glossary_mentions, search_sql.GLOSSARY_MENTIONS_SQL),
        (search.file_search, search_sql.FILE_SEARCH_SQL),
        (search.word_pairs, search_sql.WORD_PAIRS_SQL),
    ):
        assert same_rows(rounded(rows(job(spark, folder))), rounded(con.execute(sql).fetchall())), job.__name__


def test_replaced_runs(spark, scratch):
    assert same_rows(rows(listing.old_runs_cleanup_plan(spark, ODD)), duck(listing_sql.OLD_RUNS_CLEANUP_PLAN_SQL, ODD, ["fs_listing"]))
    entries = [("/d/run-1", True, 1), ("/d/run-10", True, 2), ("/d/run-2", True, 1), ("/d/run-3", True, 9), ("/d/run-1/run-x", True, 3)]
    files = ["/d/run-1/_SUCCESS", "/d/run-1/a/.b", "/d/run-10/_SUCCESS", "/d/run-2/_SUCCESS", "/d/run-1/run-x/f", "/d/run-3/f", "/d/run-10/g"]
    table = spark.createDataFrame([*entries, *((f, False, 5) for f in files)], "path string, is_dir boolean, m long")
    table.selectExpr("path", "is_dir", "timestamp_seconds(m) modified", "10L length", "cast(3 as smallint) replication").write.parquet(f"{scratch}/fs_listing.parquet")
    found = {r["path"]: (r["n_files"], int(r["freed_bytes"])) for r in listing.old_runs_cleanup_plan(spark, str(scratch)).collect()}
    assert found == {"/d/run-1": (3, 90), "/d/run-2": (1, 30)}


def test_a_long_text_is_not_repeated_for_each_of_its_pieces(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(routing, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    long = "".join(chr(0x4E00 + i) for i in range(5_000))
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "x string")
    found = mentions(table(long, "short"), "x", table(long[40:60], long[7], "hor", "none").toDF("y"), "y")
    assert sorted(rows(found)) == sorted([(long, long[40:60]), (long, long[7]), ("short", "hor")])
    assert sum(estimated_bytes(df) for df in kept) < 1_000_000
