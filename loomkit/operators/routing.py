"""Choosing an output file or folder for each row.

Three ways of routing, each an ordinary column so that any writer can use it:
a byte hash of the key, a table of key prefixes, and the first substring rule
that a text contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.hashing import hash_bucket
from loomkit.sinks.workspace import materialize

# Phone-number prefixes and their output files; any other phone goes to file 4.
PHONE_PREFIX_RULES: tuple[tuple[str, int], ...] = (("136", 0), ("137", 1), ("138", 2), ("139", 3))
PHONE_PREFIX_DEFAULT = 4

# URL substrings and the folder each routes to, first match wins; the rest go to "other".
URL_ROUTE_RULES: tuple[tuple[str, str], ...] = (
    (".example.org", "org"),
    ("shop.", "shop"),
    (".test", "test"),
)
URL_ROUTE_DEFAULT = "other"


def prefix_bucket(key: Column, rules: Sequence[tuple[str, int]], default: int) -> Column:
    """The bucket of the first prefix the key starts with, else ``default``."""
    out: Column | None = None
    for prefix, bucket in rules:
        cond = key.startswith(prefix)
        out = F.when(cond, F.lit(bucket)) if out is None else out.when(cond, F.lit(bucket))
    if out is None:
        return F.lit(default).cast("int")
    return out.otherwise(F.lit(default)).cast("int")


def first_substring_route(text: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """The route of the first rule whose substring occurs in the text, else ``default``."""
    out: Column | None = None
    for needle, route in rules:
        cond = text.contains(needle)
        out = F.when(cond, F.lit(route)) if out is None else out.when(cond, F.lit(route))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def with_hash_bucket(df: DataFrame, key: str, n: int, out: str = "bucket") -> DataFrame:
    """Adds the byte-hash bucket (0..n-1) of a string key."""
    return df.withColumn(out, hash_bucket(key, n))


def with_prefix_bucket(
    df: DataFrame,
    key: str = "phone",
    rules: Sequence[tuple[str, int]] = PHONE_PREFIX_RULES,
    default: int = PHONE_PREFIX_DEFAULT,
    out: str = "bucket",
) -> DataFrame:
    """Adds the prefix bucket of a key; null and short keys take the default."""
    return df.withColumn(out, prefix_bucket(F.col(key), rules, default))


def route_by_content(
    df: DataFrame,
    col: str = "url",
    rules: Sequence[tuple[str, str]] = URL_ROUTE_RULES,
    default: str = URL_ROUTE_DEFAULT,
    out: str = "route",
) -> DataFrame:
    """Adds the route of the first matching substring rule; null text takes the default."""
    return df.withColumn(out, first_substring_route(F.col(col), rules, default))


def longest_ending(df: DataFrame, name: str, rules: DataFrame, ending: str, out: str) -> DataFrame:
    """Adds the longest ending in a table of rules that a dotted name belongs to, or null.

    ``a.b.test`` belongs to ``a.b.test``, ``b.test`` and ``test``. Each distinct
    name is looked up once, with one row for each of its endings, so the work
    does not grow with the number of rules per name and the table may have any size.
    """
    parts = F.split(name, r"\.", -1)
    endings = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    pieces = df.select(name).distinct().select(F.col(name).alias("_name"), F.explode(endings).alias("_ending"))
    known = rules.select(F.col(ending).alias("_ending")).distinct()
    longest = pieces.join(known, "_ending").groupBy("_name").agg(F.max_by("_ending", F.length("_ending")).alias(out))
    return df.join(longest, F.col(name) == F.col("_name"), "left").drop("_name")


def mentions(texts: DataFrame, text: str, terms: DataFrame, term: str, gram: int = 3) -> DataFrame:
    """``text`` and ``term`` for every distinct text that contains a term anywhere inside.

    Comparing all texts with all terms would not scale. A term is looked up
    under the one of its ``gram``-character pieces that the fewest texts have,
    and only texts with that piece are searched. Shorter terms are looked up
    whole. Empty terms are left out. Pieces stand beside the number of their
    text, since a long text has as many pieces as characters.
    """
    pieces = lambda c, n: F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(c) - n + 1), lambda i: F.substr(c, i, n)))
    a, b = F.col("_text"), F.col("_term")
    distinct_texts = texts.select(F.col(text).alias("_text")).filter(F.char_length(text) > 0).distinct()
    numbered = materialize(distinct_texts.select(F.monotonically_increasing_id().alias("_id"), a))
    needed = terms.select(F.col(term).alias("_term")).filter(F.char_length(term) > 0).distinct()
    needed = needed.withColumn("_n", F.least(F.char_length(b), F.lit(gram)))
    lengths = F.sequence(F.lit(1), F.least(F.char_length(a), F.lit(gram)))
    found = materialize(numbered.select("_id", F.explode(F.flatten(F.transform(lengths, lambda n: pieces(a, n)))).alias("_piece")))
    frequency = found.groupBy("_piece").agg(F.count(F.lit(1)).alias("_texts"))
    choices = needed.select(b, F.explode(pieces(b, F.col("_n"))).alias("_piece")).join(frequency, "_piece", "left")
    # A piece that no text has rules the term out; it counts as the rarest.
    rarest = choices.groupBy("_term").agg(F.min_by("_piece", F.struct(F.coalesce("_texts", F.lit(0)), "_piece")).alias("_piece"))
    likely = found.join(rarest, "_piece").select("_id", b)
    return numbered.join(likely, "_id").filter(F.contains(a, b)).select(a.alias(text), b.alias(term))
