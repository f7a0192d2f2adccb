"""Runs of a text: stretches of words that repeat with a fixed period.

The suffixes of a text, sorted, form a tree of intervals: all suffixes of an
interval begin with the same words, and the longer that common beginning, the
deeper the interval. Intervals are visited from the bottom up. Each lists its
suffixes in text order, and every suffix has the class of the word on its left.
Two neighbours in the list that come from different children and have different
left classes are a maximal pair: their common words cannot be extended on either
side. If they stand no further apart than those words are long, the words from
the first to the end of the second are exactly one run, and the distance is its
smallest period. Nothing has to be extended or merged afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm import flat
from loomkit.llm.rows import passes


def repeating_texts(words: np.ndarray, firsts: np.ndarray, shared: int) -> np.ndarray:
    """Which texts hold the same ``shared`` words in two places, as every text with a run does."""
    at, text = flat.whole_grams(firsts, shared)
    grams = flat.span_hashes(flat.prefix_sums(words), at, at + shared)
    keys = np.sort(flat.mixed(grams + text.astype(np.uint64)) >> np.uint64(32) | text.astype(np.uint64) << np.uint64(32))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64)


def sorted_suffixes(words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of all texts in one order, and how many words each shares with the one before it.

    ``text`` and ``ends`` give each word's text and where that text ends. Ranks
    by the first words are doubled until no two are equal; going back through
    them gives the shared words.
    """
    place = np.arange(len(words))
    ranks = np.unique(words + flat.mixed(text.astype(np.uint64) + np.uint64(1)), return_inverse=True)[1]
    levels, reach = [np.append(ranks, -1)], 1
    while ranks.max(initial=-1) + 1 < len(words):
        follow = np.where(place + reach < ends, ranks[np.minimum(place + reach, len(words) - 1)] + 1, 0)
        ranks = np.unique(ranks * (len(words) + 1) + follow, return_inverse=True)[1]
        levels.append(np.append(ranks, -1))
        reach *= 2
    order = np.argsort(ranks)
    common = np.zeros(len(order), np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(levels))):
        same = levels[level][a] == levels[level][b]
        step = same.astype(np.int64) << level
        a, b = a + step, b + step
        common[1:] += step
    return order, common


def maximal_pairs(order: np.ndarray, common: np.ndarray, left: np.ndarray, shared: int) -> Iterator[tuple[int, int, int]]:
    """``first``, ``second`` and shared words of neighbouring maximal pairs no further apart than these words.

    ``order`` and ``common`` are the sorted suffixes and their shared words;
    intervals with fewer than ``shared`` words are left out.
    """
    open_ones: list[tuple[int, list[list[int]]]] = []  # an interval's shared words, and its children's lists
    following_words = np.append(common[1:], 0)
    inside = (common >= shared) | (following_words >= shared)
    left = left.tolist()
    for suffix, following in zip(order[inside].tolist(), following_words[inside].tolist()):
        child = [suffix]
        while open_ones and open_ones[-1][0] > following:
            length, children = open_ones.pop()
            children.append(child)
            children.sort(key=len)
            child = children.pop()
            added = {x: number for number, part in enumerate(children) for x in part}
            for x in sorted(added):
                if x > child[-1]:
                    child.append(x)
                else:
                    insort(child, x)
            yield from _neighbours(child, added, left, length)
        if following >= shared:
            if open_ones and open_ones[-1][0] == following:
                open_ones[-1][1].append(child)
            else:
                open_ones.append((following, [child]))


def _neighbours(places: list[int], added: dict[int, int], left: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """The maximal pairs between a node's children, of which all but the largest were ``added``."""
    for x in added:
        i = bisect_left(places, x)
        for a, b in ((i - 1, i), (i, i + 1)):
            if a < 0 or b == len(places) or (a == i - 1 and places[a] in added):
                continue  # two added ones meet once, from the first of them
            first, second = places[a], places[b]
            if second - first <= length and left[first] != left[second] and added.get(first) != added.get(second):
                yield first, second, length


def text_runs(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``least`` words, by start and period; starts count through all texts."""
    shared = -(-least // 2)
    chosen = repeating_texts(words, firsts, shared)
    sizes = np.diff(firsts)[chosen]
    text = np.repeat(np.arange(len(chosen)), sizes)
    ends = np.cumsum(sizes)
    place = np.arange(len(text)) - (ends - sizes)[text] + firsts[:-1][chosen][text]
    own = words[place]
    order, common = sorted_suffixes(own, text, ends[text])
    left = np.unique(own, return_inverse=True)[1]
    left = np.append(-1, left[:-1])
    left[(ends - sizes)[sizes > 0]] = -1
    pairs = np.array([(place[a], n + b - a, b - a) for a, b, n in maximal_pairs(order, common, left, shared) if n + b - a >= least], np.int64).reshape(-1, 3)
    return tuple(pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))].T)


def kept_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[kept]
    starts, ends = starts[kept], ends[kept]
    joined = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
    # The white space behind a word becomes its space, so the bytes stay where they are.
    data = np.append(data, np.uint8(0))
    data[ends[joined]] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + joined, -1)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    sums = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sums.astype(np.int64)), pa.py_buffer(data[inside].tobytes())).cast(pa.string())


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed_text`` for each row of ``docs``.

    Words are runs of characters other than space and the control characters
    from tab to carriage return. A run is a stretch of words in which words q
    apart are equal, for its smallest such period q, that is at least ``least``
    words and two periods long and that no neighbouring word extends. ``runs``
    lists ``start`` (from 0), ``length`` and ``period``, by start, then period.
    ``collapsed_text`` has the words that are left when every run keeps only its
    first period, joined by single spaces; a word that any run drops is gone.

    Texts are independent of each other, so nothing is shuffled. A null or empty
    text has no words, no runs and an empty collapsed text. Rows with equal or
    null ids stay rows of their own, and no other column is read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            data, offsets = flat.flat_bytes(batch.column("text"))
            starts, ends, firsts = flat.word_spans(data, offsets)
            start, length, period = text_runs(flat.word_hashes(data, starts, ends), firsts, least)
            dropped = np.zeros(len(starts) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            bounds = np.searchsorted(start, firsts)
            within = start - np.repeat(firsts[:-1], np.diff(bounds))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (within, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(np.diff(firsts)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                    kept_words(data, offsets, starts, ends, firsts, np.cumsum(dropped)[:-1] == 0),
                ],
                ["doc", "n_words", "runs", "collapsed_text"],
            )

    source = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    schema = f"doc {source.schema['doc'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return source.mapInArrow(find, schema).withColumnRenamed("doc", doc_id)
