"""Runs of repeating words against brute force."""

from __future__ import annotations

import random

from loomkit.llm import queries
from loomkit.llm.word_runs import word_runs


def runs_of(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period, the smallest first."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts() -> list[list[str]]:
    """Made-up texts over few words, many of them with a repeating stretch."""
    rng = random.Random(2)
    texts = []
    for _ in range(400):
        kinds = rng.choice([1, 2, 3, 40])
        words = [f"é{rng.randrange(kinds)}" for _ in range(rng.randrange(60))]
        first, period = rng.randrange(60), rng.randrange(1, 9)
        texts.append([w if i < first else words[min(first + (i - first) % period, len(words) - 1)] for i, w in enumerate(words)])
    return texts


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = _texts()
    rng = random.Random(3)
    rows = [(i, rng.choice(["", " ", "\n\t"]) + rng.choice([" ", " \x0b\n"]).join(w), "x", 7) for i, w in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, doc int").repartition(3)
    for least in (12, 5):
        got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed_text"], r["n_words"]) for r in word_runs(docs, least=least).collect()}
        found = {i: runs_of(w, least) for i, w in enumerate(texts)}
        assert got == {i: (found[i], collapsed(w, found[i]), len(w)) for i, w in enumerate(texts)}
        assert sum(map(bool, found.values())) > 50


def test_long_repeated_null_and_empty_texts(spark):
    long_text = " ".join(str(i % 700) for i in range(70_000)) + " end"
    rows = [(1, long_text), (2, None), (2, ""), (None, "a " * 12), (3, "　 x")]
    got = word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]]) for r in got] == [
        (1, 70_001, [(0, 70_000, 700)]),
        (2, 0, []),
        (2, 0, []),
        (None, 12, [(0, 12, 1)]),
        (3, 2, []),
    ]
    assert [r["collapsed_text"] for r in got][1:] == ["", "", "a", "　 x"]
    assert got[0]["collapsed_text"] == " ".join(map(str, range(700))) + " end"
    assert word_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_report_names_the_longest_run_with_the_earliest_start(spark):
    docs = spark.createDataFrame([(1, "x " * 12 + "y z " * 6), (2, "no run")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.word_run_table(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 1, 12_000) and tuple(rows[2])[1:6] == (0, None, None, None, None)
