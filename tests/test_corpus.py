"""Corpus jobs against plain-Python versions of the same rules, on the odd tables."""

from __future__ import annotations

import collections
import math
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import decode, folder_of, in_folder, lines, name_of, strict_int, text_hash, tokens
from conftest import MEDIUM, ODD, SMALL, rows, same_rows
from loomkit.plans import corpus as C

WORDS = "/corpus/words"


def _files(tables_dir):
    return pq.read_table(f"{tables_dir}/text_files.parquet").to_pylist()


def _folder_lines(tables_dir, folder):
    out = []
    for r in _files(tables_dir):
        if in_folder(r["path"], folder):
            for i, line in enumerate(lines(decode(r["content"])), start=1):
                out.append((r["path"], i, line))
    return out


def _word_counts(tables_dir, folder=WORDS):
    c = collections.Counter()
    for _, _, line in _folder_lines(tables_dir, folder):
        c.update(tokens(line))
    return c


@pytest.mark.parametrize("tables_dir", [ODD, SMALL])
def test_word_count_one_file(spark, tables_dir, scratch):
    out = str(scratch / "wc")
    got = {r["word"]: r["n"] for r in C.word_count_one_file(spark, tables_dir, out_dir=out).collect()}
    assert got == dict(_word_counts(tables_dir))
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    written = (Path(out) / parts[0]).read_bytes().decode("utf-8").split("\n")
    assert written[-1] == ""
    keys = [line.rsplit("\t", 1)[0] for line in written[:-1]]
    assert keys == sorted(keys, key=lambda w: w.encode("utf-8"))
    with pytest.raises(Exception):
        C.word_count_one_file(spark, tables_dir, out_dir=out)


def test_word_count_hash_files(spark, scratch):
    out = str(scratch / "wch")
    got = C.word_count_hash_files(spark, ODD, out_dir=out).collect()
    expected = _word_counts(ODD)
    assert {r["word"]: r["n"] for r in got} == dict(expected)
    assert all(r["bucket"] == text_hash(r["word"]) % 2 for r in got)
    assert sorted(p[:10] for p in os.listdir(out) if p.startswith("part-")) == ["part-00000", "part-00001"]


def test_tokenize_lines(spark):
    got = rows(C.tokenize_lines(spark, ODD))
    expected = [
        (p, n, i, w) for p, n, line in _folder_lines(ODD, WORDS) for i, w in enumerate(tokens(line))
    ]
    assert same_rows(got, expected)


def test_per_file_counts_index_and_tfidf(spark, scratch):
    per = collections.defaultdict(collections.Counter)
    for p, _, line in _folder_lines(ODD, WORDS):
        per[p].update(tokens(line))
    got = {(r["path"], r["word"]): r["n"] for r in C.word_count_per_file(spark, ODD).collect()}
    assert got == {(p, w): n for p, c in per.items() for w, n in c.items()}
    index = C.inverted_index_build(spark, ODD, out_dir=str(scratch / "idx")).collect()
    expected = collections.defaultdict(list)
    for p, c in per.items():
        for w, n in c.items():
            expected[w].append((name_of(p), n))
    assert {r["word"]: [tuple(x) for x in r["postings"]] for r in index} == {
        w: sorted(v, key=lambda x: x[0].encode("utf-8")) for w, v in expected.items()
    }
    assert all(r["n_docs"] == len(r["postings"]) for r in index)
    n_files = sum(1 for c in per.values() if sum(c.values()) > 0)
    df = collections.Counter(w for c in per.values() for w in c)
    for r in C.tfidf_per_file(spark, ODD).collect():
        tf = per[r["path"]][r["word"]] / sum(per[r["path"]].values())
        idf = math.log(n_files / df[r["word"]])
        assert math.isclose(r["tf"], tf) and math.isclose(r["idf"], idf, abs_tol=1e-12)
        assert math.isclose(r["tfidf"], tf * idf, abs_tol=1e-12)


def test_top_words_and_heavy_hitters(spark):
    counts = _word_counts(MEDIUM)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    got = [(r["rank"], r["word"], r["n"]) for r in C.top_words(spark, MEDIUM, k=25).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked[:25])]
    total = sum(counts.values())
    heavy = {r["word"]: r["n_est"] for r in C.heavy_hitter_words_approx(spark, MEDIUM, share=0.01).collect()}
    assert {w for w, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[w] >= 0.005 * total and abs(n - counts[w]) <= 0.001 * total for w, n in heavy.items())


def test_hash_bucket_balance(spark):
    counts = _word_counts(ODD)
    got = {r["bucket"]: (r["n_words"], r["n_tokens"]) for r in C.hash_bucket_balance(spark, ODD, n=16).collect()}
    expected = {b: [0, 0] for b in range(16)}
    for w, n in counts.items():
        expected[text_hash(w) % 16][0] += 1
        expected[text_hash(w) % 16][1] += n
    assert got == {b: tuple(v) for b, v in expected.items()}


def _visible(tables_dir):
    return [r for r in _files(tables_dir) if not name_of(r["path"]).startswith(("_", "."))]


def test_folder_stats_and_distinct_words(spark):
    stats = collections.defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in _visible(ODD):
        s = stats[folder_of(r["path"])]
        s[0] += 1
        s[1] += len(r["content"])
        for line in lines(decode(r["content"])):
            s[2] += 1
            t = tokens(line)
            s[3] += len(t)
            s[4].update(t)
    got = {r["folder"]: tuple(r)[1:] for r in C.corpus_folder_stats(spark, ODD).collect()}
    assert got == {f: (a, b, c, d, len(e)) for f, (a, b, c, d, e) in stats.items()}
    approx = {r["folder"]: r["n_words_est"] for r in C.distinct_words_approx(spark, ODD).collect()}
    assert set(approx) == {f for f, s in stats.items() if s[3] > 0}
    assert all(abs(approx[f] - len(stats[f][4])) <= 0.05 * len(stats[f][4]) for f in approx)


def test_text_file_health(spark):
    got = {r["path"]: tuple(r)[1:] for r in C.text_file_health(spark, ODD).collect()}
    expected = {}
    for r in _visible(ODD):
        b = r["content"]
        body = b[3:] if b.startswith(b"\xef\xbb\xbf") else b
        text = body.decode("utf-8", "replace")
        n_invalid = text.count("�") - body.count("�".encode("utf-8"))
        crlf = text.count("\r\n")
        cr = text.count("\r") - crlf
        lf = text.count("\n") - crlf
        kinds = [k for k, n in (("crlf", crlf), ("cr", cr), ("lf", lf)) if n]
        line_end = "none" if not kinds else kinds[0] if len(kinds) == 1 else "mixed"
        expected[r["path"]] = (
            len(b), b.startswith(b"\xef\xbb\xbf"), n_invalid, line_end, b.endswith((b"\r", b"\n")),
            len(lines(text)),
        )
    assert got == expected


def _kv(tables_dir):
    out = []
    for _, _, line in _folder_lines(tables_dir, "/corpus/kv"):
        key, _, value = line.partition(" ")
        out.append((key, value))
    return out


def test_kv_jobs(spark):
    pairs = _kv(ODD)
    counts = collections.Counter(k for k, _ in pairs)
    empties = collections.Counter(k for k, v in pairs if v == "")
    got = {r["key"]: (r["n_lines"], r["n_empty_values"]) for r in C.key_value_line_counts(spark, ODD).collect()}
    assert got == {k: (n, empties[k]) for k, n in counts.items()}
    values = collections.defaultdict(set)
    for k, v in pairs:
        values[k].add(v)
    got = {r["key"]: (r["n_values"], list(r["values"])) for r in C.kv_values_per_key(spark, ODD).collect()}
    assert got == {k: (len(v), sorted(v, key=lambda s: s.encode("utf-8"))) for k, v in values.items()}


def test_roster_load(spark, scratch):
    out = str(scratch / "roster")
    got = rows(C.roster_tsv_load(spark, ODD, out_dir=out))
    good, bad = [], []
    for p, n, line in _folder_lines(ODD, "/corpus/roster"):
        f = line.split("\t")
        vals = [strict_int(f[i], 32) for i in (0, 2, 3)] if len(f) == 4 else [None]
        if len(f) == 4 and None not in vals:
            good.append((p, n, vals[0], f[1], vals[1], vals[2]))
        else:
            bad.append((p, n, line))
    assert same_rows(got, good)
    assert same_rows(rows(spark.read.parquet(f"{out}/quarantine")), bad)


def test_line_batches(spark):
    expected = collections.defaultdict(lambda: [None, 0, 0])
    for p, n, line in _folder_lines(ODD, "/corpus/lines"):
        e = expected[(name_of(p), (n - 1) // 3)]
        e[0] = n if e[0] is None else min(e[0], n)
        e[1] += 1
        e[2] += len(tokens(line))
    got = {(r["doc"], r["batch"]): (r["first_line"], r["n_lines"], r["n_tokens"])
           for r in C.line_batches(spark, ODD).collect()}
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_compact_keeps_every_line(spark, scratch):
    out = str(scratch / "compact")
    got = {r["line"]: r["n"] for r in C.compact_small_files(spark, ODD, out_dir=out).collect()}
    expected = collections.Counter(line for _, _, line in _folder_lines(ODD, "/corpus/lines"))
    assert got == dict(expected)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    total = sum(len(k.encode("utf-8")) + 1 for k in expected.elements())
    assert 1 <= len(parts) <= -(-total // (64 * 1024 * 1024)) + 1


def test_pack_inventory_and_duplicates(spark, scratch):
    files = _files(ODD)
    packed = {r["path"]: (bytes(r["content"]), r["n_bytes"])
              for r in C.pack_files_table(spark, ODD, out_dir=str(scratch / "pack")).collect()}
    assert packed == {r["path"]: (r["content"], len(r["content"])) for r in _visible(ODD)}
    inv = {r["path"]: (r["name"], r["folder"], r["length"]) for r in C.file_inventory(spark, ODD).collect()}
    assert inv == {r["path"]: (name_of(r["path"]), folder_of(r["path"]), len(r["content"]))
                   for r in files if r["path"].startswith("/corpus/")}
    groups = collections.defaultdict(list)
    for r in files:
        if r["content"]:
            groups[r["content"]].append(r["path"])
    expected = sorted(
        (sorted(p, key=lambda s: s.encode("utf-8")), len(p), len(c)) for c, p in groups.items() if len(p) > 1
    )
    got = sorted((list(r["paths"]), r["n_files"], r["n_bytes"]) for r in C.duplicate_text_files(spark, ODD).collect())
    assert got == expected


def test_word_count_plan_stays_in_the_jvm(spark):
    df = C.folder_word_counts(spark, MEDIUM)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(path,/corpus/words/)" in scan
    assert "modified" not in scan.split("ReadSchema:")[1].split("\n")[0]
    assert df.filter(F.col("n") > 0).count() == len(_word_counts(MEDIUM))
