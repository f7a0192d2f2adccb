"""Removing long byte strings that stand more than once in a corpus.

Repeats are found by merging Burrows-Wheeler transforms. A transform lists, for
all suffixes of a text in sorted order, the symbol before each. Transforms of
several shards merge without comparing suffixes: an interleave of the shards
that is right for the first h symbols becomes right for h + 1 when its entries
are dealt out by the symbol before them. The round in which two neighbours part
is their common prefix, so groups that are still together after ``length``
bytes are the repeated strings.

A symbol here is a run of a quarter of ``length`` bytes, so four rounds decide.
A first pass cuts texts into stretches around anchors, under which all copies of a
string meet. A stretch that stands in several places as a whole is decided by its
hash. Text is sent only for the different stretches of one anchor, once for each.
If they are too many for one task, they are cut into shorter ones that share more text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm import flat
from loomkit.llm.rows import packed, passes, unpacked, written

#: Symbols in a repeated string, and so rounds of a merge.
ROUNDS = 4
#: Bytes of text whose transform is built at once, before shards merge.
SHARD_BYTES = 80_000
#: Bytes of text that are merged at once, and the most under one anchor. Merging takes some 300 times as much memory.
BUCKET_BYTES = 200_000


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Order by key, equal keys as they stand; keys and places are sorted as one number where they fit."""
    bits = max(1, len(keys) - 1).bit_length()
    if len(keys) and int(keys.max()).bit_length() + bits <= 64:
        both = np.sort((keys.astype(np.uint64) << np.uint64(bits)) | np.arange(len(keys), dtype=np.uint64))
        return (both & np.uint64((1 << bits) - 1)).astype(np.int64)
    return np.argsort(keys, kind="stable")


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the order of the keys, equal for equal keys."""
    order = _stable_order(keys)
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def transform(symbols: np.ndarray, after: np.ndarray, before: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's suffixes in sorted order, and the symbol before each (0 at a text's start).

    ``after`` and ``before`` give the neighbouring symbols' places, or -1. The
    order is exact for suffixes of up to ``depth`` symbols.
    """
    ranks, reach, step = symbols, 1, after
    while reach < depth:
        follow = np.where(step >= 0, ranks[step] + np.uint64(1), np.uint64(0))
        ranks = _ranks(ranks * np.uint64(int(follow.max(initial=0)) + 1) + follow)
        step = np.where(step >= 0, step[step], -1)
        reach *= 2
    order = _stable_order(ranks)
    return order, np.where(before[order] >= 0, symbols[before[order]], np.uint64(0))


def merged_groups(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges transforms: for each place of the merged order, the entry and its group.

    Entries are numbered through all transforms. Entries of one group share
    their first ``rounds`` symbols.
    """
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    group = np.zeros(len(symbols), np.int64)
    entry = np.arange(len(symbols))
    for _ in range(rounds):
        before = symbols[entry]
        order = _stable_order(before)
        shard, symbol, group = shard[order], before[order], group[order]
        parts = np.zeros(len(group), bool)
        parts[1:] = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(parts)
        # The n-th entry of a shard in the merged order is the n-th of its own order.
        entry = np.empty(len(shard), np.int64)
        entry[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    return entry, group


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Which bytes of the joined texts start a string of ``length`` bytes that starts elsewhere too."""
    size = length // ROUNDS
    sizes = np.array([len(t) for t in texts], np.int64)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    # Each text gets one more place, so that every chain of symbols ends in a place without one.
    places = np.concatenate([[0], np.cumsum(sizes + 1)])
    grams = flat.gram_hashes(flat.prefix_sums(flat.BYTE_VALUES[data]), size)
    symbols = np.zeros(places[-1], np.uint64)
    at, text = flat.whole_grams(firsts, size)
    symbols[at + text] = _ranks(grams[at]) + np.uint64(1)
    own = np.repeat(np.arange(len(texts)), sizes + 1)
    place = np.arange(places[-1])
    after = np.where(symbols > 0, place + size, -1)
    before = np.where(place - size >= places[own], place - size, -1)
    orders, transforms, a = [], [], 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(places, places[a] + SHARD_BYTES, side="right")) - 1)
        low, high = places[a], places[b]
        inner = [np.where(x[low:high] >= 0, x[low:high] - low, -1) for x in (after, before)]
        depth = int(sizes[a:b].max()) // size + 1
        order, symbol = transform(symbols[low:high], *inner, depth)
        orders.append(order + low)
        transforms.append(symbol)
        a = b
    entry, group = merged_groups(transforms, ROUNDS)
    place = np.concatenate(orders)[entry]
    whole = place + length <= places[own[place] + 1] - 1
    together = np.bincount(group[whole], minlength=len(group) + 1)
    found = np.zeros(places[-1], bool)
    found[place[whole]] = together[group[whole]] > 1
    return np.delete(found, places[1:] - 1)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Cuts each text's starts of long strings into runs that share an anchor.

    The anchor of a string is the least hash of its runs of length / 4 bytes,
    so copies of a string have equal anchors wherever they stand. ``stretch`` is
    the hash of all text that a run's strings cover.
    """
    size = length // ROUNDS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            data, offsets = flat.flat_bytes(batch.column("text"))
            at, text = flat.whole_grams(offsets, length)
            if not len(at):
                continue
            sums = flat.prefix_sums(flat.BYTE_VALUES[data])
            grams = flat.gram_hashes(sums, size)
            placed = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            least = flat.sliding_min(placed, length - size + 1)[at]
            heads = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
            own = text[heads]
            start = at[heads]
            stop = start + np.diff(heads, append=len(at))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(own)),
                    pa.array(grams[least[heads] & np.uint64(0xFFFFFFFF)].view(np.int64)),
                    pa.array(flat.span_hashes(sums, start, stop - 1 + length).view(np.int64)),
                    pa.array(start - offsets[own]),
                    pa.array(stop - offsets[own]),
                ],
                ["doc", "anchor", "stretch", "start", "stop"],
            )

    return docs.mapInArrow(find, "doc long, anchor long, stretch long, start long, stop long")


def _narrowed(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Cuts stretches into shorter ones, whose strings start at most ``width`` places apart.

    ``texts`` are stretches whose strings share an anchor. Cuts are made at fixed
    distances from it, so that copies of a string come under the same new one:
    the hash of the text that all strings between two cuts share. With a
    ``width`` of 1 that is the whole string.
    """
    size = length // ROUNDS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            data, offsets = flat.flat_bytes(batch.column("text"))
            sums = flat.prefix_sums(flat.BYTE_VALUES[data])
            grams = flat.gram_hashes(sums, size) >> np.uint64(32)
            start, stop = offsets[:-1], offsets[1:] - length + 1
            place = np.array([i + np.argmin(grams[i : j + length - size]) for i, j in zip(start, stop)], np.int64)
            most = (place - start) // width
            counts = most - (place - stop + 1) // width + 1
            text = np.repeat(np.arange(len(start)), counts)
            within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            last = place[text] - (most[text] - within) * width
            first = last - width + 1
            a, b = np.maximum(start[text], first), np.minimum(stop[text], last + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(text)),
                    pa.array(flat.span_hashes(sums, last, first + length).view(np.int64)),
                    pa.array(flat.span_hashes(sums, a, b - 1 + length).view(np.int64)),
                    pa.array(a - start[text]),
                    pa.array(b - start[text]),
                    batch.column("known").take(pa.array(text)),
                ],
                ["doc", "anchor", "stretch", "start", "stop", "known"],
            )

    return texts.mapInArrow(cut, "doc long, anchor long, stretch long, start long, stop long, known boolean")


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """The text that each run's strings cover. ``docs`` has ``runs`` beside ``doc`` and ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            data, offsets = flat.flat_bytes(batch.column("text"))
            runs = batch.column("runs")
            text = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
            bucket, start, stop, known = (runs.flatten().field(i) for i in range(4))
            a, b = offsets[text] + start.to_numpy(), offsets[text] + stop.to_numpy() - 1 + length
            content = pa.array([data[i:j].tobytes() for i, j in zip(a, b)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [bucket, batch.column("doc").take(pa.array(text)), start, known, content], ["bucket", "doc", "start", "known", "bytes"]
            )

    return docs.mapInArrow(cut, "bucket long, doc long, start long, known boolean, bytes binary")


def _merged(stretches: DataFrame, length: int) -> DataFrame:
    """The repeated strings of stretches that meet in a ``bucket``, as ``doc``, ``start`` and ``stop``."""

    def search(stretches: pa.Table) -> pa.Table:
        texts = stretches["bytes"].to_pylist()
        found = repeated_starts(texts, length)
        firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        edges = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
        a, b = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        text = np.searchsorted(firsts, a, side="right") - 1
        shift = stretches["start"].to_numpy()[text] - firsts[text]
        rows = pa.table({"doc": stretches["doc"].combine_chunks().take(pa.array(text)), "start": a + shift, "stop": b + shift})
        return rows.filter(pa.array(~stretches["known"].to_numpy()[text]))

    return stretches.groupBy("bucket").applyInArrow(search, "doc long, start long, stop long")


def _repeats(docs: DataFrame, cut: DataFrame, length: int, width: int) -> DataFrame:
    """``doc``, ``start`` and ``stop`` of repeated strings among the runs in ``cut``, whose strings start within ``width`` places."""
    anchors = written(cut)
    twice = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    met = written(anchors.join(twice, "anchor", "left_semi"))
    run, known = F.struct("doc", "start", "stop"), (F.count(F.lit(1)) > 1) | F.max("known")
    kinds = met.groupBy("stretch").agg(F.min("anchor").alias("anchor"), known.alias("known"), F.min(run).alias("run"))
    kinds = written(kinds.select("stretch", "anchor", "known", "run.*"))
    whole = met.join(kinds.filter("known").select("stretch"), "stretch", "left_semi").select("doc", "start", "stop")

    size = F.sum(F.col("stop") - F.col("start") + length).alias("size")
    several = written(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), size).filter("n > 1"))
    buckets = 1 + (several.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    # Too much text under one anchor has no bucket.
    bucket = F.when(F.col("size") <= BUCKET_BYTES, F.pmod("anchor", F.lit(buckets)))
    sent = kinds.join(several.select("anchor", "size"), "anchor").withColumn("bucket", bucket)
    runs = sent.groupBy("doc").agg(F.collect_list(F.struct("bucket", "start", "stop", "known")).alias("runs"))
    stretches = _stretches(docs.join(runs, "doc"), length)
    if several.filter(F.col("size") > BUCKET_BYTES).isEmpty():
        return whole.unionByName(_merged(stretches, length))

    stretches = written(stretches)
    crowded = stretches.filter(F.col("bucket").isNull() & (F.octet_length("bytes") >= length)).withColumn("text_id", F.xxhash64("doc", "start"))
    texts = crowded.select(F.col("text_id").alias("doc"), F.col("bytes").alias("text"), "known")
    width = max(1, width // 4)
    inside = _repeats(texts, _narrowed(texts, length, width), length, width).toDF("text_id", "a", "b")
    placed = inside.join(crowded.select("text_id", "doc", "start"), "text_id")
    placed = placed.select("doc", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("stop"))
    return whole.unionByName(_merged(stretches.filter("bucket is not null"), length)).unionByName(placed)


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``start`` and ``stop``: runs of byte positions at which repeated strings start."""
    return _repeats(docs, _anchors(docs, length).withColumn("known", F.lit(False)), length, length - length // ROUNDS + 1)


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to each row.

    Every byte is removed that is covered by a string of ``length`` bytes which
    also starts anywhere else, in the same text or another; copies may overlap,
    all of them go, and strings never cross texts. ``n_spans`` counts the
    maximal removed runs. ``length`` must be a multiple of four. With
    ``whole_characters``, characters that a run covers in part are kept, so
    ``kept`` stays valid UTF-8.

    A null text is empty, and a text shorter than ``length`` stays whole. Ids
    must be unique: of rows with equal ids, only one is searched. A row without
    an id is kept whole. Input columns with the name of a result are replaced.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    runs = repeated_runs(source.filter(F.col("doc").isNotNull() & (F.octet_length("text") >= length)), length)
    spans = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(texts, spans):
            data = (t or "").encode()
            if found is None or not len(found):
                out.append((data, len(data), 0, 0))
                continue
            starts, stops = (np.array([s[k] for s in found], np.int64) for k in ("start", "stop"))
            edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops - 1 + length, minlength=len(data) + 1)
            gone = np.cumsum(edges)[: len(data)] > 0
            values = np.frombuffer(data, np.uint8)
            if whole_characters:
                first = np.flatnonzero((values & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(first, append=len(data)))
            n_spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            out.append((values[~gone].tobytes(), len(data), int(gone.sum()), n_spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = packed(docs, doc=doc_id).withColumn("doc", F.col("doc").cast("long")).join(spans, "doc", "left")
    done = rows.select("row", cut(F.col("row")[text], "spans").alias("cut")).select("row", "cut.*")
    return unpacked(done, "kept", "n_bytes", "n_removed", "n_spans")
