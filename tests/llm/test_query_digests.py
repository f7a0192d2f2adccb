"""The corpus queries on small tables: columns and digests against direct calculations."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loomkit.llm import queries
from loomkit.llm.tokens import rank_encoding

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: a shared passage, copies, benchmark words, null, empty and odd ones."""
    rng = random.Random(9)

    def prose(n: int) -> str:
        return " ".join(rng.choice(["reed", "Sedge", "tarn", "újra", "vale", "wold"]) + str(rng.randrange(99)) for _ in range(n))

    passage = prose(90)
    found: dict[int, str | None] = {i: prose(rng.randrange(5, 120)) for i in range(10, 30)}
    found |= {1: None, 2: "", 3: " \n\t", 4: passage, 5: prose(20) + "\n" + passage, 6: passage + " " + prose(8), 7: "日本語。" * 40, 8: found[12], 9: "x" * 900}
    return found


@pytest.fixture(scope="module")
def tables(texts, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    ids = list(texts)
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array([texts[i] for i in ids], pa.string())}), folder / "documents.parquet")
    items = {"b2": texts[4][40:200].encode().upper().decode(), "b10": "Reed1 tarn2", "b1": texts[4][:150], "none": None, "signs": "?!"}
    pq.write_table(pa.table({"item_id": list(items), "text": pa.array(items.values(), pa.string())}), folder / "benchmark.parquet")
    rng = np.random.default_rng(4)
    vectors = [*rng.standard_normal((298, 8)).tolist(), None, [0.0] * 8]
    vectors[7] = vectors[100]
    pq.write_table(pa.table({"vec_id": np.arange(300), "embedding": pa.array(vectors, pa.list_(pa.float32()))}), folder / "embeddings.parquet")
    return str(folder)


def by_id(df, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_shards_hold_every_document_once(spark, tables, texts):
    found = by_id(queries.document_shards(spark, tables), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert {i: f[:3] for i, f in found.items()} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for i, t in texts.items()}
    slots = [sorted(f[4] for f in found.values() if f[3] == shard) for shard in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert {f[5] for f in found.values()} == {None}


def test_contamination_by_windows_of_thirteen_words(spark, tables, texts):
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {r["item_id"]: words(r["text"]) for r in pq.read_table(f"{tables}/benchmark.parquet").to_pylist()}
    expected = {}
    for i, text in texts.items():
        own, hit, met = words(text), set(), set()
        for item, sought in items.items():
            size = min(13, len(sought))
            windows = {tuple(sought[k : k + size]) for k in range(len(sought) - size + 1)} if size else set()
            for k in range(len(own) - size + 1 if size else 0):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    met.add(item)
        expected[i] = (len(own), len(hit), len(met), digest(",".join(sorted(met))), bool(hit) and 20 * len(hit) >= len(own))
    assert {e[2] for e in expected.values()} >= {0, 2}
    assert by_id(queries.benchmark_contamination(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_repeated_strings_are_cut(spark, tables, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    places: dict[bytes, list] = {}
    for i, d in data.items():
        for k in range(len(d) - 399):
            places.setdefault(d[k : k + 400], []).append((i, k))
    gone = {i: np.zeros(len(d), bool) for i, d in data.items()}
    for found in places.values():
        for i, k in found if len(found) > 1 else []:
            gone[i][k : k + 400] = True
    spans = {i: int(np.count_nonzero(np.diff(g.astype(int), prepend=0) == 1)) for i, g in gone.items()}
    kept = {i: digest(bytes(b for b, g in zip(d, gone[i]) if not g)) for i, d in data.items()}
    expected = {i: (len(d), int(gone[i].sum()), spans[i], kept[i]) for i, d in data.items()}
    assert by_id(queries.removed_repeats(spark, tables), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_token_digests(spark, tables, texts):
    encoding = rank_encoding(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    ids = {i: encoding.encode_ordinary(t or "") for i, t in texts.items()}
    expected = {i: (len(x), digest(little_endian(x)), digest(texts[i] or "")) for i, x in ids.items()}
    assert by_id(queries.token_round_trip(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256") == expected

    tokenizer, start, stored = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), 0, {}
    for i in sorted(texts):
        own = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        stored[i] = (start, len(own), zlib.crc32(little_endian(own)))
        start += len(own)
    assert by_id(queries.stored_token_ids(spark, tables), "start", "n_tokens", "ids_crc32") == stored


def test_neighbours_of_every_hundredth_vector(spark, tables):
    vectors = {r["vec_id"]: np.array(r["embedding"], "f8") for r in pq.read_table(f"{tables}/embeddings.parquet").to_pylist()[:298]}
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in queries.embedding_neighbours(spark, tables).collect()}
    assert set(found) == {(q, rank) for q in (0, 100, 200) for rank in range(1, 11)}
    assert found[100, 1] == (7, 0.0)
    met = 0
    for query in (0, 100, 200):
        nearest = sorted((float(np.linalg.norm(v - vectors[query])), i) for i, v in vectors.items() if i != query)[:10]
        own = [found[query, rank] for rank in range(1, 11)]
        assert [(s, i) for i, s in own] == sorted((s, i) for i, s in own)
        assert all(abs(s - np.linalg.norm(vectors[i] - vectors[query])) < 1e-12 for i, s in own)
        met += len({i for _, i in nearest} & {i for i, _ in own})
    assert met >= 27
