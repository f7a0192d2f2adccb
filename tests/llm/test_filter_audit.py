"""What filters remove in every order, against applying them one after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from loomkit.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def _documents() -> list[tuple]:
    """Made-up texts that fail some of the filters, with copies, null and empty ones."""
    rng = random.Random(4)
    texts = [None, "", " \n", "A B", "x|y"]
    for _ in range(60):
        kinds, n = rng.choice([30, 100_000]), rng.choice([40, 99, 100, 130])
        words = [rng.choice(["w", "w", "W" * rng.choice([1, 6])]) + str(rng.randrange(kinds)) for _ in range(n)]
        texts.append(" ".join(words) + rng.choice(["", "", " $", "\t"]))
    texts += [rng.choice(texts) for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 3 - 50, t, rng.choice(["en", "fr", None]), "x", 1) for i, t in enumerate(texts)]


def _failures(rows: list[tuple]) -> dict[int, set[str]]:
    first: dict[str, int] = {}
    for doc, text, *_ in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    found = {}
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search(r"[#$%&*|]", text))}
        failed |= {"C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": first[text] < doc}
        found[doc] = {name for name, x in failed.items() if x}
    return found


def test_audit_equals_filtering_in_every_order(spark):
    rows = _documents()
    labels = [(doc, doc % 2, int(doc % 5 == 0)) for doc, *_ in rows[:70]] + [(10**6, 1, 1), (None, 1, 1)]
    failures, marks = _failures(rows), {doc: (q, t) for doc, q, t in labels}
    removed_in_all, expected = Counter(), {}
    for part in ("en", "fr", ""):
        docs = [doc for doc, _, lang, *_ in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in failures[d]]
                left = [d for d in left if name not in failures[d]]
                failing = [d for d in docs if name in failures[d]]
                lost = [sum(marks.get(d, (0, 0))[k] for d in gone) for k in (0, 1)]
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(failures[d] == {name} for d in failing), *lost]
                removed_in_all[part, name] += len(gone)
    audit = filter_audit.order_audit(
        filter_audit.text_failures(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)), filter_audit.TEXT_FILTERS, ("good", "toxic")
    )
    assert audit.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in audit.collect()}
    assert got == {key: [*values, removed_in_all[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a", "en", "x", 1), (None, "a", "en", "x", 1), (5, "a", "en", "x", 1)], DOCS)
    labels = spark.createDataFrame([], LABELS)
    counts = filter_audit.text_failures(docs, labels)
    last = filter_audit.order_audit(counts, "ABCDE").filter("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r["kept"], r["removed"]) for r in last] == [(1, 2), (0, 1), (0, 0), (0, 0), (0, 0)]
    assert filter_audit.order_audit(filter_audit.text_failures(docs.limit(0), labels), "ABCDE").collect() == []


def test_every_order_is_in_one_interval_of_each_set_of_failures():
    for n in (1, 3, 4):
        orders = list(permutations(range(n)))
        steps = {}
        for mask, step, first, stop in filter_audit.removal_intervals(n):
            for rank in range(first, stop):
                assert (mask, rank) not in steps
                steps[mask, rank] = step
        assert steps == {(m, r): 1 + next(i for i, x in enumerate(o) if m >> x & 1) for m in range(1, 2**n) for r, o in enumerate(orders)}
