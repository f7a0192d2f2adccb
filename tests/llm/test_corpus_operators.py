"""Corpus operators against brute force on small rows, odd rows among them."""

from __future__ import annotations

import io
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomkit.llm import (
    bpe,
    decontaminate,
    language_id,
    near_duplicates,
    neighbours,
    sharding,
    suffix_dedup,
    token_files,
    token_lengths,
    window_dedup,
)
from loomkit.llm.tokens import rank_encoding

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Extra columns carry names that the operators use for their own results.
SCHEMA = "doc_id long, text string, row string, shard string, kept string, doc int, lang_pred int"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["alder", "birch", "Čedr", "dune", "elm", "fjord", "grove", "hill", "isle", "jade"]) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, runs of one character, null and empty ones."""
    rng = random.Random(5)
    base, passage = _prose(rng, 120), _prose(rng, 80)
    found = {i: _prose(rng, rng.randrange(1, 150)) for i in range(10, 40)}
    found |= {1: base, 2: base, 3: base + " " + _prose(rng, 5), 4: _prose(rng, 9) + " " + passage, 5: passage + "\n" + _prose(rng, 20)}
    found |= {6: None, 7: "", 8: "  \n", 9: "a" * 3000, 50: "one", 51: "one", 52: "12 34 !!", 53: passage[:450] + "é" + passage[:450], 54: _prose(rng, 9000)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y", "z", 1, 2) for i, t in texts.items()] + [(None, "a row without an id", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_exact_and_slots_gapless(docs, empty):
    rows = sharding.shuffle_into_shards(docs, 4, block_rows=5).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert Counter(r["text"] for r in rows) == Counter(r["text"] for r in docs.collect())
    assert sharding.shuffle_into_shards(empty, 4).collect() == []


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    drawn = [sharding.hypergeometric(rng, 300, 700, 100) for _ in range(4000)]
    assert abs(np.mean(drawn) - 30) < 0.4 and abs(np.var(drawn) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5
    assert 0 < sharding.hypergeometric(rng, 4 * 10**12, 8 * 10**12, 10**6) < 10**6
    matrix = sharding.communication_matrix([5, 0, 17, 100], 3, seed=2)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 100] and sorted(matrix.sum(axis=0)) == [40, 41, 41]


def _benchmark_words(text: str | None) -> list[str]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def test_benchmark_hits_equal_brute_force(spark, docs, texts, empty):
    long_words = texts[54].split()
    items = {1: " ".join(long_words[100:140]), 2: "ONE", 3: texts[4][:70], 4: None, 5: "", 6: texts[5], 7: " ".join(texts[1].split()[3:7])}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        words = _benchmark_words(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    expected = {}
    for doc, text in texts.items():
        words, hit, found = _benchmark_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        expected[doc] = (len(words), len(hit), found, bool(hit) and 20 * len(hit) >= len(words))
    rows = decontaminate.benchmark_hits(docs, table).filter("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["item_ids"]), r["contaminated"]) for r in rows} == expected
    assert decontaminate.benchmark_hits(empty, table).collect() == []
    assert decontaminate.benchmark_hits(docs, table.limit(0)).filter("n_hit > 0").collect() == []


def _without(data: bytes, length: int, seen: Counter) -> bytes:
    gone = set()
    for i in range(len(data) - length + 1):
        if seen[data[i : i + length]] > 1:
            gone.update(range(i, i + length))
    return bytes(b for i, b in enumerate(data) if i not in gone)


def test_repeated_strings_are_removed_everywhere(docs, texts, empty):
    length = 400
    whole = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i : i + length] for b in whole.values() for i in range(len(b) - length + 1))
    rows = suffix_dedup.remove_repeated_strings(docs).collect()
    got = {r["doc_id"]: bytes(r["kept"]) for r in rows}
    assert got.pop(None) == b"a row without an id"
    assert got == {i: _without(b, length, seen) for i, b in whole.items()}
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in rows)
    whole_characters = suffix_dedup.remove_repeated_strings(docs, whole_characters=True).collect()
    assert all(len(r["kept"].decode()) >= 0 for r in whole_characters)
    assert suffix_dedup.remove_repeated_strings(empty).collect() == []


def test_a_passage_in_very_many_texts_is_never_merged_at_once(spark, monkeypatch):
    """Made-up texts: one passage among different words in each, copied with a few of them now and then."""
    limit, sent, stretches = 20_000, [], suffix_dedup._stretches
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", limit)
    monkeypatch.setattr(suffix_dedup, "_stretches", lambda *args: sent.append(stretches(*args)) or sent[-1])
    rng = random.Random(4)
    passage = _prose(rng, 50)
    around = [(_prose(rng, 60), _prose(rng, 60)) for _ in range(400)]
    texts = {i: f"{before} {passage} {after}" for i, (before, after) in enumerate(around)}
    for i in range(0, 400, 9):
        k = rng.randrange(len(around[i][0]))
        texts[1000 + i] = f"{_prose(rng, 40)} {around[i][0][k:]} {passage} {around[i][1][: rng.randrange(300)]} {_prose(rng, 40)}"
    seen = Counter(t.encode()[i : i + 400] for t in texts.values() for i in range(len(t.encode()) - 399))
    rows = suffix_dedup.remove_repeated_strings(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == {i: _without(t.encode(), 400, seen) for i, t in texts.items()}
    assert sum(r["n_removed"] > 0 for r in rows) > 40
    sizes = [r["size"] for df in sent for r in df.filter("bucket is not null").groupBy("bucket").agg(F.sum(F.octet_length("bytes")).alias("size")).collect()]
    assert 0 < max(sizes) < 5 * limit


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: rows[i]["n_links"] for i in sets} == {i: len(near) for i, near in linked.items()}
    assert [rows[i]["class_id"] for i in (1, 2, 3, 50, 51, 6, 7)] == [1, 1, 1, 50, 50, 6, 7]
    assert rows[None]["class_id"] is None
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng = random.Random(3)
    base = _prose(rng, 300).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 300, 10)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in rows} == {(0, len(near) - 1)}


def test_near_copies_meet_although_both_are_unlike_the_smallest_id(spark):
    sketches = {1: b"a" * 90, 2: b"b" * 90, 3: b"b" * 85 + b"c" * 5, 4: b"d" * 90, 5: b"a" * 90}
    rows = [(i, [7, 100 + i], bytearray(s)) for i, s in sketches.items()]
    classes = spark.createDataFrame(rows, "doc long, prefixes array<long>, sketch binary")
    links = {tuple(sorted(r)) for r in near_duplicates.candidate_links(classes, 0.7).select("doc", "leader").collect()}
    assert links == {(1, 5), (2, 3)}


def test_more_texts_than_16_bits_can_number_have_their_own_shingles():
    texts = [f"w{i % 1000} x{i}" for i in range((1 << 16) + 3)]
    shingles, firsts = near_duplicates.shingle_sets(pa.array(texts), 2)
    assert len(firsts) == len(texts) + 1 and (np.diff(firsts) == 1).all()
    assert shingles[-3:].tolist() == near_duplicates.shingle_sets(pa.array(texts[-3:]), 2)[0].tolist()


def test_a_chain_of_links_is_one_class(spark):
    words = _prose(random.Random(4), 200).split()
    # Each text is linked with the one before and after it only, and ids fall towards both ends.
    ids = [1, 10, 11, 2, 12, 3]
    chain = [(i, " ".join(words[8 * k : 8 * k + 100])) for k, i in enumerate(ids)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {i: (1, 1 if i in (1, 3) else 2) for i in ids}


def test_tree_encoding_equals_encoding_at_once(docs, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    whole = rank_encoding(path)
    rng = random.Random(8)
    odd = ["".join(rng.choice(["a", "B", " ", "  ", "\n", "'re", "'", "9", "é", "語", "!", " x"]) for _ in range(n)) for n in (0, 1, 50, 700, 3000)]
    for text in [*odd, *(t for t in texts.values() if t)]:
        ids = bpe.encode_tree(text, path, leaf=37)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert bpe.decode_tree(ids, path, leaf=11) == text.encode()
    ids = docs.select("text", bpe.encoded(F.col("text"), leaf=100).alias("ids"))
    assert ids.select("text", bpe.decoded(F.col("ids")).cast("string").alias("back")).filter("coalesce(text, '') <> back").count() == 0


def test_long_texts_without_spaces_are_encoded_about_once(monkeypatch):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    rng, direct, encoded = random.Random(3), bpe._ids, []
    monkeypatch.setattr(bpe, "_ids", lambda text, path: encoded.append(len(text)) or direct(text, path))
    stops = "".join(rng.choice("的一是不了人我在有他。") for _ in range(100_000))
    for text, most in [(stops, 1.1), ("的" * 100_000, 1.1), ("a b" + "x" * 100_000, 3)]:
        encoded.clear()
        assert bpe.encode_tree(text, path, leaf=1000).tolist() == rank_encoding(path).encode_ordinary(text)
        assert sum(encoded) <= most * len(text)


def test_white_space_too_long_for_the_pattern_is_encoded():
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    for text in ["a" + " " * 20_000 + "b", "\n" * 10_000 + "b " + " \n" * 9000]:
        assert bpe.encode_tree(text, path).tolist() == rank_encoding(path).encode_ordinary(text)
    longer = "a" + " " * 1_500_000 + "b"
    assert bpe.decode_tree(bpe.encode_tree(longer, path), path) == longer.encode()


@pytest.mark.parametrize("part_bytes", [window_dedup.PART_BYTES, 2000])
def test_windows_of_earlier_documents_are_removed(docs, texts, empty, monkeypatch, part_bytes):
    monkeypatch.setattr(window_dedup, "PART_BYTES", part_bytes)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    least: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            least.setdefault(tuple(words[i][k : k + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - 12) if least[tuple(own[k : k + 13])] < i for p in range(k, k + 13)}
        expected[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    rows = window_dedup.remove_repeated_windows(docs).filter("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows} == expected
    assert window_dedup.remove_repeated_windows(empty).collect() == []


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16))
    vectors[5:40] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0, None] * 8), (9400, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, lambda i: i % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 3000, 100):
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3000), distances)) if i != q][:10]
        hits += len(set(true) & {i for i, _ in found[q]})
        assert all(abs(distances[i] - s) < 1e-12 for i, s in found[q])
    assert set(found) == set(range(0, 3000, 100)) and hits >= 270
    few = neighbours.nearest_neighbours(table.filter("vec_id in (3, 7, 100)"), lambda i: i == 7).collect()
    assert [(r["rank"], r["vec_id"]) for r in few] == [(1, 3), (2, 100)]
    assert neighbours.nearest_neighbours(table.limit(0), lambda i: i == 7).collect() == []


def test_a_query_does_not_count_as_its_own_neighbour(spark):
    vectors = np.random.default_rng(2).standard_normal((1000, 32))
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    queries = index.withColumnRenamed("id", "query")
    assert neighbours.fitting_level(index, queries, 1, 0.93, 100) < neighbours.LEVELS


def test_vectors_far_from_tight_clusters_find_their_neighbours_too(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((20, 16)) * 5
    vectors = np.concatenate([centres[np.arange(3800) % 20] + rng.standard_normal((3800, 16)) * 0.05, rng.standard_normal((200, 16)) * 5])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for r in neighbours.nearest_neighbours(table, lambda i: (i % 10 == 0)).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    lone = range(3800, 4000, 10)
    true = {q: np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11].tolist() for q in lone}
    assert all(len(found[q]) == 10 for q in range(0, 4000, 10))
    assert sum(len(found[q] & set(true[q])) for q in lone) >= 0.9 * 10 * len(lone)


def test_token_files_give_back_every_document(spark, docs, texts, empty):
    tokenizer = token_files.Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    files = token_files.write_token_files(docs)
    rows = token_files.read_token_files(spark, files).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(texts)
    start = 0
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = token_files.read_token_files(spark, files, [3, 54]).orderBy("start").collect()
    assert some == [r for r in rows if r["doc_id"] in (3, 54)]
    assert token_files.read_token_files(spark, token_files.write_token_files(empty)).collect() == []


def test_a_damaged_frame_is_noticed_and_others_stay_readable():
    out = io.BytesIO()
    token_files.write_file(out, [(i, np.arange(i, i + 50, dtype=np.uint32)) for i in range(6)], frame_ids=100)
    data = bytearray(out.getvalue())
    assert [ids[0] for _, _, ids in token_files.read_file(io.BytesIO(data))] == list(range(6))
    data[12] ^= 0xFF
    with pytest.raises(Exception):
        list(token_files.read_file(io.BytesIO(data)))
    assert [(d, s) for d, s, _ in token_files.read_file(io.BytesIO(data), {5})] == [(5, 250)]


def test_languages_of_unseen_texts(spark, docs):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"], "cc": ["ção", "nh", "lha"]}
    rows = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(20))) for lang, s in sounds.items() for _ in range(60)]
    table = spark.createDataFrame([*rows, (None, "kalo"), ("aa", None)], "lang string, text string")
    model = language_id.fit(table.filter("lang is not null").limit(150))
    found = language_id.identify(table.filter("lang is not null and text is not null"), model)
    assert found.filter("lang <> lang_pred or score < 0 or score > 1").count() == 0
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(docs, model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (6, 7, 8, 52)) and odd[50][0] in sounds
    nothing = language_id.fit(table.limit(0))
    assert language_id.identify(docs, nothing).filter("lang_pred <> 'und'").count() == 0


def _grams(text: str) -> set[bytes]:
    data = text.encode().lower()
    return {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}


def test_language_scores_equal_a_direct_kernel_regression(spark):
    rng = random.Random(11)
    labelled = [(lang, " ".join("".join(rng.choices(s, k=2)) for _ in range(6))) for lang, s in {"aa": "kalomi", "bb": "lostrung"}.items() for _ in range(12)]
    model = language_id.fit(spark.createDataFrame(labelled, "lang string, text string"), sample=20, landmarks=20)
    asked = ["kala lomi", "Strung lo", "mi ung ka xyz"]
    found = language_id.identify(spark.createDataFrame(list(enumerate(asked)), "i int, text string"), model).orderBy("i").collect()

    known = [_grams(t) for _, t in labelled]
    every = set().union(*known)

    def kernel(a: set[bytes], b: set[bytes]) -> float:
        return len(a & b) / (len(a & every) * len(b)) ** 0.5

    near = np.array([[kernel(a, b) for b in known] for a in known])
    scores = []
    for lang in ("aa", "bb"):
        y = np.array([1.0 if own == lang else -1.0 for own, _ in labelled])
        weights = near.T / 12
        alpha = np.linalg.solve(weights @ near + 0.1 / len(known) * near, weights @ y)
        scores.append([sum(kernel(_grams(t), k) * a for k, a in zip(known, alpha)) for t in asked])
    best = np.array(scores)
    assert [r["lang_pred"] for r in found] == [("aa", "bb")[j] for j in best.argmax(axis=0)]
    assert np.allclose([r["score"] for r in found], np.clip((best.max(axis=0) + 1) / 2, 0, 1), atol=1e-3)


def test_many_languages_share_the_sample(spark):
    rows = [(f"l{i:02}", f"{chr(0x61 + i)}{chr(0x62 + i)} " * 5 + str(k)) for i in range(20) for k in range(9)]
    table = spark.createDataFrame(rows, "lang string, text string")
    for most in (40, 1):
        model = language_id.fit(table, most_texts=most)
        assert language_id.identify(table, model).filter("lang = lang_pred").count() == len(rows)


def test_context_limits_equal_direct_sums(docs, empty):
    encoding = rank_encoding(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    lengths = [len(encoding.encode_ordinary(r["text"] or "")) for r in docs.collect()]
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs)).collect()
    assert {r["n_tokens"]: r["n_docs"] for r in rows} == Counter(lengths)
    for r in rows:
        limit = r["n_tokens"]
        assert r["docs_over"] == sum(n > limit for n in lengths)
        assert r["tokens_within"] == sum(n for n in lengths if n <= limit)
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert (r["total_docs"], r["total_tokens"]) == (len(lengths), sum(lengths))
    assert token_lengths.context_limits(token_lengths.length_histogram(empty)).collect() == []
