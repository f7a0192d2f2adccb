"""Groups of near copies, by a join of signatures under a Hamming distance.

A text's signature is a row of minima of its shingles under random hash
functions. Two texts differ in each place with a chance of one less their Jaccard
index, so near copies have signatures at a small distance. Signatures are cut
into chunks, each place left out of its chunk in turn, and what remains of the
chunk is a key. If two signatures differ in fewer places than twice the number of
chunks, some chunk differs in one place at most, and the texts meet under a key:
no pair within that distance is missed. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm import flat
from loomkit.llm.components import connected
from loomkit.llm.near_duplicates import candidate_links, minima, shingle_sets, verified_links
from loomkit.llm.rows import passes, written

#: Places of the longest signature.
MOST_PLACES = 128
#: Texts of a group that are compared at once.
BLOCK = 256
#: Shingles of small groups that share a task.
POOLED = 2_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def signature_layout(threshold: float, recall: float) -> tuple[int, int]:
    """The number of chunks and the places in each.

    Chunks are as long as they can be while texts at the threshold are within
    the distance that the chunks cover with a chance of ``recall``.
    """
    for width in range(8, 1, -1):
        for chunks in range(1, MOST_PLACES // width + 1):
            n = width * chunks
            near = sum(comb(n, k) * (1 - threshold) ** k * threshold ** (n - k) for k in range(2 * chunks))
            if near >= recall:
                return chunks, width
    raise ValueError(f"no signature of {MOST_PLACES} places finds texts with a similarity of {threshold}")


def signatures(docs: DataFrame, words: int, chunks: int, width: int) -> DataFrame:
    """``doc``, ``n_shingles``, ``same`` (equal for equal sets), the keys (``prefixes``) and one byte of each place (``sketch``).

    Capitals A-Z count as small letters. Texts without words have no row.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            shingles, firsts = shingle_sets(pc.ascii_lower(batch.column("text")), words)
            sizes = np.diff(firsts)
            filled = np.flatnonzero(sizes)
            if not len(filled):
                continue
            places = minima(shingles, firsts, chunks * width)
            same = flat.mixed(np.add.reduceat(flat.mixed(shingles + np.uint64(1)), firsts[filled]) + sizes[filled].astype(np.uint64))
            values = flat.mixed((places & np.uint32(0xFFFF)).astype(np.uint64) + (np.arange(chunks * width, dtype=np.uint64) << np.uint64(16)))
            values = values.reshape(-1, chunks, width)
            # A chunk's sum without one place, and that place's number.
            keys = flat.mixed(values.sum(axis=2, keepdims=True) - values + np.arange(width, dtype=np.uint64)).reshape(len(filled), -1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(filled)),
                    pa.array(sizes[filled]),
                    pa.array(same.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.view(np.int64).ravel()),
                    pa.array([x.tobytes() for x in places.astype(np.uint8)], pa.binary()),
                ],
                ["doc", "n_shingles", "same", "prefixes", "sketch"],
            )

    return docs.mapInArrow(sign, "doc long, n_shingles long, same long, prefixes array<long>, sketch binary")


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def with_first_block(groups: DataFrame) -> DataFrame:
    """Deals out the texts of each group so that all of them meet those of its first block.

    Groups of one block share tasks of about ``POOLED`` shingles.
    """
    pooled = 1 + (groups.agg(F.sum("n_shingles")).first()[0] or 0) // POOLED
    placed = groups.withColumn("last", _blocks("size") - 1).withColumn("block", F.pmod(F.xxhash64("doc"), F.col("last") + 1).cast("int"))
    met = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("last"))).otherwise(F.array(F.lit(0)))
    task = F.when(F.col("last") == 0, F.pmod(F.xxhash64("component"), F.lit(pooled))).otherwise(F.col("component"))
    dealt = placed.withColumn("met", F.explode(met)).withColumns({"task": task, "first": F.lit(0), "second": F.greatest("block", "met")})
    return dealt.select("task", "first", "second", "component", "block", "doc")


def with_stragglers(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Deals out the texts of groups that ``links`` leave in several parts.

    The texts outside a group's largest part meet all of its texts.
    """
    roots = connected(links, "doc", "root").withColumnRenamed("node", "doc")
    rooted = groups.filter(F.col("size") > BLOCK).join(roots, "doc", "left").select("component", "doc", F.coalesce("root", "doc").alias("root"))
    parts = rooted.groupBy("component", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("component").agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("all"), F.max("n").alias("rest"))
    parted = rooted.join(largest.filter("rest < all").withColumn("outside", F.col("all") - F.col("rest")), "component")
    blocks, all_blocks = _blocks("outside"), _blocks("outside") + _blocks("rest")
    out = F.col("root") != F.col("main")
    block = F.when(out, F.pmod(F.xxhash64("doc"), blocks)).otherwise(blocks + F.pmod(F.xxhash64("doc"), _blocks("rest"))).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.when(out, all_blocks).otherwise(blocks) - 1))
    dealt = parted.withColumn("block", block).withColumn("met", met)
    return dealt.select(F.col("component").alias("task"), F.least("block", "met").alias("first"), F.greatest("block", "met").alias("second"), "component", "block", "doc")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 2, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two texts are linked when the Jaccard index of their sets of ``words``-word
    shingles is ``threshold`` or more. Words are runs of characters other than
    space and the control characters from tab to carriage return, with A-Z as
    small letters; a text with fewer words than a shingle has one of all its
    words. ``component_id`` is the smallest id that links lead to, over any
    number of steps, and ``kept`` says that it is the row's own.

    All pairs whose signatures are within the covered distance are found, and a
    pair at the threshold is within it with a chance of ``recall``. Texts with
    equal sets are compared once for all. In a large group all texts are first
    compared with those of one random block, then the few that this leaves apart
    with all others, so a group of very many copies takes work in proportion to its size.

    A null text and one without words have no shingles and no links. A row
    without an id has a null component and is kept. Ids should be unique: rows
    with equal ids are one document, with the text of one of them.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    usable = source.filter("doc is not null and text is not null")
    chunks, width = signature_layout(threshold, recall)
    signed = written(signatures(usable, words, chunks, width))
    known = signed.groupBy("doc").agg(F.max(F.struct("n_shingles", "same")).alias("of")).select("doc", "of.*")
    owners = written(known.join(known.groupBy("same").agg(F.min("doc").alias("first")), "same"))
    firsts = owners.filter("doc = first").select("doc", "n_shingles", "same")
    classes = written(signed.join(firsts, ["doc", "n_shingles", "same"], "left_semi").dropDuplicates(["doc"]))

    # Sketches agree in the places that the covered distance leaves; equal bytes by chance are taken off.
    least_alike = (256 * (1 - (2 * chunks - 1) / (chunks * width)) - 1) / 255
    grouped = connected(candidate_links(classes, least_alike), "doc", "leader").select(F.col("root").alias("component"), F.col("node").alias("doc"))
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    groups = written(grouped.join(sizes, "component").join(firsts.select("doc", "n_shingles"), "doc"))
    lowered = F.translate("text", CAPITALS, CAPITALS.lower()).alias("text")
    texts = written(usable.join(groups.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]).select("doc", lowered, F.lit(1).alias("copies")))

    def links(dealt: DataFrame) -> DataFrame:
        return written(verified_links(dealt.join(texts, "doc"), words, threshold).filter("doc <> root").select("doc", "root"))

    met = links(with_first_block(groups))
    met = met.unionByName(links(with_stragglers(groups, met)))
    roots = connected(met, "doc", "root").select(F.col("node").alias("first"), "root")
    found = owners.join(roots, "first", "left").select("doc", "n_shingles", F.coalesce("root", "first").alias("component_id"))
    return source.select("doc").join(found, "doc", "left").select(
        F.col("doc").alias(doc_id),
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc"), F.lit(True)).alias("kept"),
    )
