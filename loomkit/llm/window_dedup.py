"""Removing runs of words that already stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm import flat
from loomkit.llm.rows import packed, passes, unpacked

#: Text bytes in which repeats are settled before hashes are sent.
PASS_BYTES = 4_000_000
#: Text bytes whose windows meet in one group.
PART_BYTES = 16_000_000

#: Windows of several texts that share a range of hash values, as flat
#: little-endian arrays. ``lows`` has the low 16 bits of each window's word
#: position, as steps from the one before, all low bytes first: high bytes are
#: mostly zero, which the shuffle compresses. ``docs``, ``highs`` and ``counts``
#: say for how many windows in a row the text and the position's other bits
#: hold. Windows already known to be repeated have no ``hashes``.
PARCEL = "part int, docs binary, highs binary, counts binary, lows binary, hashes binary"


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(changed)


def repeats_smaller(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have the hash of an entry with a smaller document id."""
    order = np.argsort(hashes)
    heads = _runs(hashes[order])
    least = np.minimum.reduceat(docs[order], heads) if len(heads) else docs
    found = np.empty(len(hashes), bool)
    found[order] = docs[order] > np.repeat(least, np.diff(heads, append=len(hashes)))
    return found


def _parcel(part: int, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> dict:
    heads = _runs(docs, places >> 16)
    steps = np.diff(places.astype("<u2"), prepend=np.uint16(0))
    return {
        "part": part,
        "docs": docs[heads].astype("<i8").tobytes(),
        "highs": (places[heads] >> 16).astype("<u4").tobytes(),
        "counts": np.diff(heads, append=len(docs)).astype("<u4").tobytes(),
        "lows": steps.view(np.uint8).reshape(-1, 2).T.tobytes(),
        "hashes": hashes.astype("<u8").tobytes(),
    }


def _opened(parcel: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.frombuffer(parcel["counts"], "<u4")
    docs = np.repeat(np.frombuffer(parcel["docs"], "<i8"), counts)
    highs = np.repeat(np.frombuffer(parcel["highs"], "<u4").astype(np.int64), counts)
    steps = np.frombuffer(parcel["lows"], np.uint8).reshape(2, -1).T.copy().view("<u2").ravel()
    return docs, (highs << 16) | np.cumsum(steps, dtype=np.uint16), np.frombuffer(parcel["hashes"], "<u8")


def _dealt(part: np.ndarray, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> Iterator[dict]:
    """One parcel for each part, its windows in the given order."""
    order = np.argsort(part, kind="stable")
    part, docs, places = part[order], docs[order], places[order]
    heads = _runs(part)
    for a, b in zip(heads, [*heads[1:], len(part)]):
        yield _parcel(int(part[a]), docs[a:b], places[a:b], np.zeros(0) if hashes is None else hashes[order[a:b]])


def _parcels(ids: np.ndarray, texts: pa.Array, window: int, parts: int) -> Iterator[dict]:
    """All windows of some texts, dealt to ``parts`` ranges by their hashes.

    Repeats among these texts are settled here, so a passage that very many
    texts share sends one hash for each pass and not one for each text.
    """
    data, offsets = flat.flat_bytes(texts)
    starts, ends, firsts = flat.word_spans(data, offsets)
    at, text = flat.whole_grams(firsts, window)
    if not len(at):
        return
    words = flat.word_hashes(data, starts, ends)
    hashes = flat.gram_hashes(flat.prefix_sums(words), window)[at]
    docs, places = ids[text], at - firsts[text]
    known = repeats_smaller(hashes, docs)
    if known.any():
        yield _parcel(int(hashes[0] % np.uint64(parts)), docs[known], places[known], hashes[:0])
    docs, places, hashes = docs[~known], places[~known], hashes[~known]
    part = (flat.mixed(hashes) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
    yield from _dealt(part, docs, places, hashes)


def _by_document(docs: np.ndarray, places: np.ndarray) -> pa.Table:
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order].astype("<u4")
    heads = _runs(docs)
    cuts = zip(heads, [*heads[1:], len(docs)])
    return pa.table({"doc": pa.array(docs[heads], pa.int64()), "places": pa.array([places[a:b].tobytes() for a, b in cuts], pa.binary())})


def repeated_windows(docs: DataFrame, doc_id: str, text: str, window: int) -> DataFrame:
    """``doc`` and ``places``: word positions where windows start that a smaller id has too.

    ``places`` holds unsigned 32-bit integers. Hashes meet by their own part
    first; what is found goes on in parcels to the part of its document.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    rows = rows.filter("doc is not null and text is not null")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(partitions, -(-(rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // PART_BYTES))

    schema = pa.schema([("part", pa.int32()), *[(n, pa.binary()) for n in ("docs", "highs", "counts", "lows", "hashes")]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches, most=PASS_BYTES):
            ids = batch.column("doc").to_numpy()
            found = list(_parcels(ids, batch.column("text"), window, parts))
            yield pa.RecordBatch.from_pylist(found, schema)

    def compare(parcels: pa.Table) -> pa.Table:
        opened = [_opened(p) for p in parcels.to_pylist()]
        known = [(d, p) for d, p, h in opened if not len(h)]
        sent = [x for x in opened if len(x[2])]
        if sent:
            ids, places, hashes = (np.concatenate(c) for c in zip(*sent))
            again = repeats_smaller(hashes, ids)
            known.append((ids[again], places[again]))
        ids, places = (np.concatenate(c) for c in zip(*known))
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        part = flat.mixed(ids.astype(np.uint64)) % np.uint64(parts)
        return pa.Table.from_pylist(list(_dealt(part, ids, places)), schema)

    def gather(parcels: pa.Table) -> pa.Table:
        return _by_document(*(np.concatenate(c) for c in list(zip(*map(_opened, parcels.to_pylist())))[:2]))

    dealt = rows.mapInArrow(deal, PARCEL)
    found = dealt.groupBy("part").applyInArrow(compare, PARCEL)
    return found.groupBy("part").applyInArrow(gather, "doc long, places binary")


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Adds ``kept_text``, ``n_words`` and ``n_removed`` to each document.

    Words are runs of characters other than space and the controls from tab to
    carriage return. Every window of ``window`` words whose words also stand
    in a row in a document with a smaller id is removed whole; overlapping
    windows merge into one removed run. All windows are judged on the input.
    ``kept_text`` joins the other words by one space.

    Each window gets a rolling 64-bit hash, and a further hash deals these to
    groups. Their number follows the size of the texts, so a group does not grow
    with the corpus.

    A null text has no words and keeps an empty text. A text shorter than the
    window stays as it is. Rows with equal ids never remove from each other;
    equal rows get equal results. A row without an id is kept whole. Input
    columns with the name of a result are replaced.
    """
    places = repeated_windows(docs, doc_id, text, window)

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(texts, places):
            words = t.encode().split() if t else []
            removed = 0
            if found is not None:
                starts = np.frombuffer(found, "<u4").astype(np.int64)
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                keep = np.cumsum(edges)[: len(words)] == 0
                removed = len(words) - int(keep.sum())
                out.append((b" ".join(compress(words, keep)).decode(), len(words), removed))
            else:
                out.append((b" ".join(words).decode(), len(words), 0))
        return pd.DataFrame(out, columns=["kept_text", "n_words", "n_removed"])

    rows = packed(docs, doc=doc_id, text=text).withColumn("doc", F.col("doc").cast("long"))
    rows = rows.select("row", "doc").join(places, "doc", "left")
    done = rows.select("row", cut(F.col("row")[text], "places").alias("cut")).select("row", "cut.*")
    return unpacked(done, "kept_text", "n_words", "n_removed")
