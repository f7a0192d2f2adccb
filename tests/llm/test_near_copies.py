"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from loomkit.llm import near_copies

SCHEMA = "doc_id long, text string, component long, root string, kept int"


def _set(text: str | None) -> frozenset:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    """Number of shingles, smallest reachable id and whether it is the own one, from all pairs."""
    sets = {i: _set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def _changed(rng: random.Random, words: list[str], n: int) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.randrange(10**6)}"
    return words


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Made-up texts: a chain of near copies, a large group whose members differ, odd texts."""
    monkeypatch.setattr(near_copies, "BLOCK", 12)
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts: dict[int, str | None] = {}
    add = lambda words, sep=" ": texts.setdefault(rng.randrange(10**6), sep.join(words))
    for _ in range(25):
        chain = prose(80)
        for _ in range(rng.randrange(1, 6)):
            add(chain)
            chain = _changed(rng, chain, rng.randrange(1, 6))
    base = prose(100)
    for _ in range(150):
        add(_changed(rng, base, rng.randrange(0, 14)), rng.choice([" ", "\n "]))
    texts |= {1: None, 2: "", 3: " \t", 4: "One", 5: "oNE", 6: "É b", 7: "é b", 8: " ".join(base).upper(), 9: "a b a b a", 10: "b a b a b"}
    rows = [(i, t, 1, "x", 5) for i, t in texts.items()] + [(None, "one", 1, "x", 5)]
    got = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) and (None, 0, None, True) in [tuple(r) for r in got]
    assert {r["doc_id"]: tuple(r)[1:] for r in got if r["doc_id"] is not None} == components(texts)
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_within_the_covered_distance_always_meet():
    chunks, width = near_copies.signature_layout(0.8, 0.9999)
    rng = np.random.default_rng(0)
    for _ in range(200):
        differing = np.zeros(chunks * width, bool)
        differing[rng.choice(chunks * width, 2 * chunks - 1, replace=False)] = True
        assert differing.reshape(chunks, width).sum(axis=1).min() <= 1
