"""Decoding raw file bytes into lines and lines into tokens.

The rules follow plain-text processing on a Hadoop-style cluster:

* one leading UTF-8 byte-order mark is dropped;
* every maximal invalid UTF-8 subpart becomes U+FFFD;
* lines end at CRLF, a lone CR or LF, and a final terminator adds no line;
* a line splits into tokens at every U+0020 only, trailing empty tokens are
  dropped, an empty line is one empty token and an all-space line has none.

Everything is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-8 encoding of U+FEFF, the byte-order mark.
UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])

# Line terminators: CRLF first so that it counts as one terminator.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bom(content: Column | str) -> Column:
    """True when the bytes start with the UTF-8 byte-order mark."""
    content = _col(content)
    return F.substring(content, 1, 3) == F.lit(UTF8_BOM)


def strip_bom(content: Column | str) -> Column:
    """Binary content without one leading byte-order mark."""
    content = _col(content)
    return F.when(has_bom(content), F.substring(content, 4, 2147483647)).otherwise(content)


def decode_utf8(content: Column | str) -> Column:
    """Bytes to text: drop one byte-order mark, replace invalid subparts with U+FFFD."""
    return F.make_valid_utf8(strip_bom(content).cast("string"))


def split_lines(text: Column | str) -> Column:
    """Array of lines; empty text has no lines and a final terminator adds none."""
    text = _col(text)
    body = F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def split_tokens(line: Column | str) -> Column:
    """Array of tokens of one line, split at U+0020 with trailing empties dropped."""
    line = _col(line)
    kept = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, " ", -1))
    )


def count_tokens(line: Column | str) -> Column:
    """Number of tokens of a line under :func:`split_tokens`."""
    return F.size(split_tokens(line)).cast("bigint")


def split_first(text: Column | str, sep: str = " ") -> tuple[Column, Column]:
    """(before, after) at the first ``sep``; without it the value is empty."""
    parts = F.split(_col(text), _regex_quote(sep), 2)
    return parts.getItem(0), F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)
