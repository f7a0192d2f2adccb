"""Finding documents that contain passages of benchmark items."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.rows import written

#: What stands between words: ASCII characters other than digits and lower-case letters.
BREAK_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; other letters keep their case. None for a null text."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BREAK_PATTERN), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sliding(values: Column, width: int, how: Callable[[Column, Column], Column]) -> Column:
    """``how`` over each ``width`` neighbours of an array, doubling the reach step by step."""

    def paired(shift: int) -> Callable[[Column], Column]:
        def pair(v: Column) -> Column:
            count = F.greatest(F.size(v) - shift, F.lit(0))
            return F.zip_with(F.slice(v, F.lit(1), count), F.slice(v, F.lit(1 + shift), count), how)

        return pair

    reach = 1
    while reach < width:
        shift = min(reach, width - reach)
        values = _once(values, paired(shift))
        reach += shift
    return values


def run_hashes(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, in order."""
    return _sliding(F.transform(words, lambda w: F.xxhash64(w)), length, lambda a, b: F.xxhash64(a, b))


def fingerprints(words: Column, window: int, short: list[int]) -> Column:
    """Hashes of which any shared run of ``window`` words has one in both texts.

    Of the hashes of all runs of k words, the least of every window - k + 1
    neighbours is kept. ``short`` lists lengths of whole items below
    ``window``; all runs of such a length are kept.
    """
    k = window // 2 + 1
    least = _sliding(run_hashes(words, k), window - k + 1, lambda a, b: F.least(a, b))
    return F.array_distinct(F.concat(least, *[run_hashes(words, n) for n in short]))


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 13,
    one_word_in: int = 20,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    A window is ``window`` consecutive words of an item, or a whole item of
    fewer words. Words inside any occurrence of a window count as hit, and
    ``item_ids`` lists the items with occurring windows. A document is
    contaminated when one word in ``one_word_in`` or more is hit.

    Winnowed fingerprints of documents and items are joined first. Only the
    documents that share one are read again, and there the hits are extended to
    every exact window. All joins are equi-joins that Spark plans by size, and
    everything runs on built-in functions.

    A null or empty text has no words and is never contaminated; an item
    without words matches nothing. Rows with equal ids share their hits, and
    rows without an id get none. Columns other than id and text are not read.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    own = items.select(F.col(f"`{item_id}`").alias("item"), words_of(F.col(f"`{text}`")).alias("words"))
    own = written(own.withColumn("n", F.size("words")).filter("n > 0"))
    short = sorted(r["n"] for r in own.filter(F.col("n") < window).select("n").distinct().collect())

    def summary(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), fingerprints(words, window, short).alias("prints"))

    prints = written(
        source.select("doc", _once(words_of(F.col("text")), summary).alias("of")).select("doc", "of.*")
    )
    sought = own.select(F.explode(fingerprints(F.col("words"), window, short)).alias("print")).distinct()
    sharing = prints.select("doc", F.explode("prints").alias("print")).join(written(sought), "print", "left_semi")
    near = written(sharing.select("doc").distinct())

    again = source.join(near, "doc", "left_semi").select("doc", words_of(F.col("text")).alias("words"))
    hits = None
    for n in [*short, window]:
        runs = again.select("doc", F.posexplode(run_hashes(F.col("words"), n)).alias("at", "run"))
        whole = own.filter(F.col("n") >= window if n == window else F.col("n") == n)
        windows = whole.select("item", F.explode(run_hashes(F.col("words"), n)).alias("run")).distinct()
        found = runs.join(written(windows), "run").select("doc", "item", F.struct("at", (F.col("at") + n).alias("to")).alias("span"))
        hits = found if hits is None else hits.unionByName(found)
    spans = hits.groupBy("doc", "span").agg(F.collect_set("item").alias("items"))
    per_doc = spans.groupBy("doc").agg(
        F.array_sort(F.collect_list("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"),
    )
    start = F.struct(F.lit(0).alias("to"), F.lit(0).alias("n"))
    covered = F.aggregate(
        "spans",
        start,
        lambda s, x: F.struct(
            F.greatest(s["to"], x["to"]).alias("to"),
            (s["n"] + F.greatest(x["to"] - F.greatest(s["to"], x["at"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"].cast("long"),
    )
    result = prints.select("doc", "n_words").join(per_doc.select("doc", covered.alias("n_hit"), "item_ids"), "doc", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return result.select(
        F.col("doc").alias(doc_id),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast(result.schema["item_ids"].dataType)).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))).alias("contaminated"),
    )
