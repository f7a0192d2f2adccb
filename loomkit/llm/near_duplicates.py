"""Similarity join of texts by the Jaccard index of their word shingles.

Candidates come from MinHash bands: each tree has a hash of a few minima of every
text, the text's prefix, and texts with an equal one meet. All prefixes have one
length, the longest with which a pair at the threshold meets in some tree almost surely.
All reported links are verified on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm import flat
from loomkit.llm.components import connected
from loomkit.llm.rows import BATCH_ROWS, passes, written

TREES, LONGEST_PREFIX = 32, 8
#: Texts that can be numbered in the 16 bits above a shingle's hash.
NUMBERED = 1 << 16
#: Texts of one candidate group that are compared at once; larger groups are split in blocks.
BLOCK = 256
#: Texts under one prefix whose sketches are compared at once.
SKETCH_BLOCK = 2048
#: Shared shingles that one matrix product covers.
COLUMNS = 4096


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix under which a pair at the threshold meets with chance ``recall``."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - threshold**length) ** TREES >= recall:
            return length
    return 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 48-bit hashes, and where each text's start.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    if len(texts) > NUMBERED:
        runs = [shingle_sets(texts.slice(at, NUMBERED), words) for at in range(0, len(texts), NUMBERED)]
        sizes = np.concatenate([np.diff(firsts) for _, firsts in runs])
        return np.concatenate([shingles for shingles, _ in runs]), np.concatenate([[0], np.cumsum(sizes)])
    data, offsets = flat.flat_bytes(texts)
    starts, ends, firsts = flat.word_spans(data, offsets)
    sums = flat.prefix_sums(flat.word_hashes(data, starts, ends))
    at, text = flat.whole_grams(firsts, words)
    counts = np.diff(firsts)
    few = np.flatnonzero((counts > 0) & (counts < words))
    hashes = np.concatenate([flat.span_hashes(sums, at, at + words), flat.span_hashes(sums, firsts[few], firsts[few + 1])])
    owner = np.concatenate([text, few]).astype(np.uint64)
    packed = np.unique((owner << np.uint64(48)) | (hashes >> np.uint64(16)))
    return packed & np.uint64((1 << 48) - 1), np.searchsorted(packed >> np.uint64(48), np.arange(len(texts) + 1).astype(np.uint64))


def minima(shingles: np.ndarray, firsts: np.ndarray, count: int) -> np.ndarray:
    """For each text that has shingles, its least shingle under ``count`` random hash functions."""
    heads = firsts[:-1][np.diff(firsts) > 0]
    values = (flat.mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, count, dtype=np.uint32)
    out = np.zeros((len(heads), count), np.uint32)
    if len(heads):
        for j in range(count):
            out[:, j] = np.minimum.reduceat(values * factors[j] + shifts[j], heads)
    return out


def signatures(docs: DataFrame, words: int, length: int) -> DataFrame:
    """``doc``, ``same`` (equal for equal shingle sets), ``prefixes`` of all trees and a ``sketch`` of 8-bit minima.

    Texts without words have no row.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            shingles, firsts = shingle_sets(batch.column("text"), words)
            filled = np.flatnonzero(np.diff(firsts))
            if not len(filled):
                continue
            least = minima(shingles, firsts, TREES * length)
            spread = flat.mixed(shingles + np.uint64(1))
            same = flat.mixed(np.add.reduceat(spread, firsts[filled]) + np.diff(firsts)[filled].astype(np.uint64))
            keys = np.zeros((len(filled), TREES), np.uint64)
            for i in range(length):
                keys = flat.mixed(keys + least[:, i::length])
            keys += np.arange(TREES, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(filled)),
                    pa.array(same.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TREES, dtype=np.int32), keys.view(np.int64).ravel()),
                    pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary()),
                ],
                ["doc", "same", "prefixes", "sketch"],
            )

    return docs.mapInArrow(sign, "doc long, same long, prefixes array<long>, sketch binary")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Jaccard index that two sketches show, with chance matches of 8-bit minima taken off."""
    return (np.count_nonzero(a == b, axis=-1) / a.shape[-1] * 256 - 1) / 255


def in_blocks(members: DataFrame, group: str, most: int) -> DataFrame:
    """Deals the members of groups to comparisons, named by ``task``, ``first`` and ``second``.

    ``members`` has ``doc`` and the ``size`` of its group. Groups of up to
    ``most`` members share tasks, whose number follows the number of members.
    Larger ones are split in blocks, and every two blocks meet.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = max(parts * 4, -(-members.count() // BATCH_ROWS))
    last = F.ceil(F.col("size") / most).cast("int") - 1
    placed = members.withColumns({"last": last, "block": F.pmod(F.xxhash64("doc"), last + 1).cast("int")})
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last")))).withColumns(
        {
            "task": F.when(F.col("last") == 0, F.pmod(F.xxhash64(group), F.lit(shared))).otherwise(F.col(group)),
            "first": F.least("block", "other"),
            "second": F.greatest("block", "other"),
        }
    ).drop("size", "last", "other")


def leader_links(classes: DataFrame, least_alike: float) -> DataFrame:
    """``doc`` and ``leader``: links of texts with the smallest id under a common prefix, if their sketches are similar.

    A group of any size costs one row for each of its texts.
    """
    met = classes.select("doc", F.explode("prefixes").alias("prefix"))
    leaders = met.groupBy("prefix").agg(F.min("doc").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = met.join(leaders, "prefix").filter("doc <> leader").select("doc", "leader").distinct()

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)) for x, y in zip(a, b)], dtype="f8")

    sketches = classes.select("doc", "sketch")
    both = links.join(sketches, "doc").join(sketches.select(F.col("doc").alias("leader"), F.col("sketch").alias("other")), "leader")
    close = written(both.filter(alike("sketch", "other") >= least_alike).select("doc", "leader"))
    # A text's leaders are linked through the smallest of them, which spares most links.
    least = close.groupBy("doc").agg(F.min("leader").alias("least"))
    others = close.join(least, "doc").filter("leader <> least").select(F.col("leader").alias("doc"), F.col("least").alias("leader"))
    return least.select("doc", F.col("least").alias("leader")).unionByName(others.distinct())


def joining_links(members: DataFrame, least_alike: float) -> DataFrame:
    """``doc`` and ``leader``: roots to join, as texts of both have a common prefix and similar sketches.

    ``members`` has ``prefix``, the ``size`` of its group, ``doc``, ``root`` and
    ``sketch``. All texts of a group with different roots are compared.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("prefix")
        prefix, block = rows["prefix"].to_numpy(), rows["block"].to_numpy()
        root = rows["root"].to_numpy().copy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(root), -1)
        crossing = rows["first"][0].as_py() != rows["second"][0].as_py()
        joined: tuple[list, list] = ([], [])
        for step in range(1, len(root)):
            a = np.flatnonzero(prefix[step:] == prefix[:-step])
            if not len(a):
                break
            a = a[(root[a] != root[a + step]) & (not crossing or block[a] != block[a + step])]
            for i in a[likeness(sketches[a], sketches[a + step]) >= least_alike]:
                low, high = sorted((root[i], root[i + step]))
                if low != high:
                    joined[0].append(high)
                    joined[1].append(low)
                    root[root == high] = low
        return pa.table({"doc": pa.array(joined[0], pa.int64()), "leader": pa.array(joined[1], pa.int64())})

    return in_blocks(members, "prefix", SKETCH_BLOCK).groupBy("task", "first", "second").applyInArrow(compare, "doc long, leader long")


def candidate_links(classes: DataFrame, least_alike: float) -> DataFrame:
    """``doc`` and ``leader``: links that connect all texts with a common prefix and similar sketches.

    Most meet through the smallest id under their prefix. Where that leaves a
    group in several parts, the texts of different parts are compared directly,
    since two near copies can both be unlike the smallest id.
    """
    near = connected(leader_links(classes, least_alike), "doc", "leader").withColumnRenamed("node", "doc")
    rooted = classes.join(near, "doc", "left").select("doc", F.coalesce("root", "doc").alias("root"), F.explode("prefixes").alias("prefix"))
    sizes = rooted.groupBy("prefix").agg(F.count(F.lit(1)).alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    parted = written(rooted.join(sizes.filter("low <> high").select("prefix", "size"), "prefix"))
    joining = joining_links(parted.join(classes.select("doc", "sketch"), "doc"), least_alike)
    return near.filter("doc <> root").withColumnRenamed("root", "leader").unionByName(joining)


def similar_pairs(shingles: np.ndarray, firsts: np.ndarray, threshold: float) -> np.ndarray:
    """A square matrix that says which texts have a Jaccard index of ``threshold`` or more."""
    sizes = np.diff(firsts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    values, text = shingles[order], text[order]
    heads = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    column = np.cumsum(heads) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else heads
    column, text = np.unique(column[shared], return_inverse=True)[1], text[shared]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + COLUMNS, COLUMNS)) if len(column) else [0]
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        present = np.zeros((len(sizes), COLUMNS), np.float32)
        present[text[a:b], column[a:b] - k * COLUMNS] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None] - common
    return common.astype(np.float64) / np.maximum(union, 1) >= threshold


def least_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each text the smallest id that links in the matrix lead to, over any number of steps."""
    while True:
        near = np.where(linked, ids[None], np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(ids, near)
        if np.array_equal(lower, ids):
            return ids
        ids = lower


def verified_links(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """``doc``, ``root`` and ``links`` from texts with their candidate group.

    ``texts`` has ``task`` (what is compared together), ``pair`` (the two blocks
    of a large group, or one block twice), ``component``, ``block``, ``doc``,
    ``copies`` and ``text``. A text gets one row from each task: ``links``
    counts copies of linked texts, ``root`` is the smallest id that the task's links lead to.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("component", "ascending"), ("doc", "ascending")])
        shingles, firsts = shingle_sets(rows["text"].combine_chunks(), words)
        component, block, doc, copies = (rows[c].to_numpy() for c in ("component", "block", "doc", "copies"))
        crossing = bool(rows.num_rows) and rows["first"][0].as_py() != rows["second"][0].as_py()
        root, links = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
        edges = np.append(np.flatnonzero(np.diff(component, prepend=component[0] - 1)), len(doc))
        for a, b in zip(edges[:-1], edges[1:]):
            linked = similar_pairs(shingles[firsts[a] : firsts[b]], firsts[a : b + 1] - firsts[a], threshold)
            if crossing:
                linked &= block[a:b, None] != block[None, a:b]
            else:
                np.fill_diagonal(linked, False)
            links[a:b] = linked @ copies[a:b]
            root[a:b] = least_reached(linked, doc[a:b])
        return pa.table({"doc": doc, "root": root, "links": links})

    return texts.groupBy("task", "first", "second").applyInArrow(compare, "doc long, root long, links long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two texts are linked when the Jaccard index of their sets of ``words``-word
    shingles is ``threshold`` or more; words are runs of characters other than
    white space. ``n_links`` counts the other rows linked with a row, copies
    included. ``class_id`` is the smallest id that links lead to, over any
    number of steps, so one row of each class has ``doc_id`` = ``class_id``.

    Texts with equal shingle sets are compared once for all. The others meet
    under prefixes of their signatures, are grouped by similar sketches, and are
    compared exactly inside their group, in blocks, without a row for each pair.
    A pair at the threshold is found with chance ``recall``, a closer one with more.

    A null text and one without words is linked with nothing, and so is a row
    without an id, whose class is null. Rows with equal ids are one document.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    usable = source.filter("doc is not null and text is not null")
    length = prefix_length(threshold, recall)
    signed = written(signatures(usable, words, length))
    same = signed.groupBy("same").agg(F.min("doc").alias("first"), F.countDistinct("doc").alias("copies"))
    owners = written(signed.select("doc", "same").join(same, "same").select("doc", "first", "copies").distinct())
    classes = written(signed.join(owners.filter("doc = first").select("doc"), "doc", "left_semi").dropDuplicates(["doc"]))

    # Five standard errors below the threshold, so that chance hides no pair.
    least_alike = threshold - 5 * (threshold * (1 - threshold) / (TREES * length)) ** 0.5
    grouped = connected(candidate_links(classes, least_alike), "doc", "leader").select(F.col("root").alias("component"), F.col("node").alias("doc"))
    placed = written(grouped.join(grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component"))
    tasks = in_blocks(placed, "component", BLOCK)
    members = owners.filter("doc = first").select("doc", "copies")
    texts = usable.dropDuplicates(["doc"]).join(placed.select("doc"), "doc", "left_semi")
    linked = written(verified_links(tasks.join(members, "doc").join(texts, "doc"), words, threshold))
    links = linked.groupBy("doc").agg(F.sum("links").alias("links"))
    roots = connected(linked.filter("doc <> root"), "doc", "root")

    known = (
        owners.join(links.withColumnRenamed("doc", "first"), "first", "left")
        .join(roots.withColumnRenamed("node", "first"), "first", "left")
        .select("doc", F.coalesce("root", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return source.select("doc").join(known, "doc", "left").select(
        F.col("doc").alias(doc_id), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
