"""Decoding, line splitting, tokenizing and hashing against plain-Python rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import decode, lines, text_hash, tokens
from loomkit.functions.hashing import hash_bucket, text_hash as spark_text_hash
from loomkit.functions.numbers import strict_int, strict_long
from loomkit.functions.text import decode_utf8, split_lines, split_tokens

EDGE_BYTES = [
    b"",
    b"\n",
    b"a",
    b"a\n",
    b"a\r\nb\rc\nd",
    b"\r\n\r\n",
    b"\xef\xbb\xbfhello\n",
    b"\xef\xbb\xbf\xef\xbb\xbfx",
    b"caf\xc3\xa9 \xff\xfe ok",
    b"\xe2\x82 half",
    b"\xf0\x9f\x98\x80 smile\r",
    b"  lead  double  trail  \n\n   \n\tx\ty",
    b"one\xe3\x80\x80two",
]


def test_decode_and_lines_match_rules(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(EDGE_BYTES)], "i int, b binary")
    got = df.select("i", split_lines(decode_utf8("b")).alias("lines")).collect()
    for r in got:
        assert list(r["lines"]) == lines(decode(EDGE_BYTES[r["i"]])), EDGE_BYTES[r["i"]]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=40))
def test_invalid_utf8_is_replaced_per_maximal_subpart(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r["i"]: r["t"] for r in df.select("i", decode_utf8("b").alias("t")).collect()}
    for i, b in enumerate(blobs):
        assert got[i] == decode(b)


def test_tokens_edge_cases(spark):
    cases = ["a  b", " a", "a b  ", "", "  ", "a\tb c", "x　y", "Velo velo", "   lead"]
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "s string")
    got = df.select("s", split_tokens("s").alias("t")).collect()
    for r in got:
        if r["s"] is None:
            assert r["t"] is None
        else:
            assert list(r["t"]) == tokens(r["s"]), r["s"]


def test_hash_vectors(spark):
    words = ["", "a", "hello", "é", "\U0001F600"]
    expected = [1, 128, 127791473, 2147482631, 350296]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(spark_text_hash("w")).collect()]
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=10), min_size=1, max_size=50), st.integers(1, 17))
def test_hash_bucket_matches_rule(spark, words, n):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [(r[0], r[1]) for r in df.select("w", hash_bucket("w", n)).collect()]
    assert all(b == text_hash(w) % n for w, b in got)


def test_strict_numbers(spark):
    cases = ["12", "+5", "-5", " 12", "12 ", "1.5", "１２", "9223372036854775807",
             "9223372036854775808", "-9223372036854775808", "2147483648", "007", "", "N/A", "12\n"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = df.select("s", strict_long(F.col("s")).alias("l"), strict_int(F.col("s")).alias("i")).collect()
    from brute import strict_int as py_int

    for r in got:
        assert r["l"] == py_int(r["s"], 64), r["s"]
        assert r["i"] == py_int(r["s"], 32), r["s"]
