"""Byte-level BPE encoding and decoding as a tree reduction over parts of a text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loomkit.llm.tokens import rank_encoding

#: Characters up to which a part is encoded in one go.
LEAF = 16_384

#: Letters of scripts in wide use, and common signs. Every version of Unicode
#: agrees on their kinds, which holds for few others.
_LETTER = r"A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώА-яء-غ\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3"
_SIGN = r"!-/:-@\[-`{-~\u3001\u3002\uFF01\uFF0C\uFF0E\uFF1A\uFF1B\uFF1F"

#: Places where a piece of the split pattern starts whatever stands around:
#: white space after another character, and a sign after a letter. No piece runs
#: on over either.
SURE_START = rf"(?<=\S)\s|(?<=[{_LETTER}])[{_SIGN}]"
_FIRST_START = regex.compile(SURE_START)
_LAST_START = regex.compile(SURE_START, regex.REVERSE)

#: White space that the library's pattern cannot take at once, as it runs out of
#: stack. All of it is one piece, but for the last character before a word.
_LONG_SPACE = regex.compile(r"\s{10000,}(?!\S)")

#: A text and its ids, or None while no sure start is known inside it.
Part = tuple[str, np.ndarray | None]


def _ids(text: str, path: str) -> np.ndarray:
    encoding, at, ids = rank_encoding(path), 0, []
    for space in _LONG_SPACE.finditer(text):
        ids += encoding.encode_ordinary(text[at : space.start()])
        ids += encoding._encode_single_piece(space.group())
        at = space.end()
    return np.array(ids + encoding.encode_ordinary(text[at:]), np.uint32)


def _tail(ids: np.ndarray, n_bytes: int, path: str) -> int:
    """How many of the last ids make up the last ``n_bytes`` bytes."""
    token, count = rank_encoding(path).decode_single_token_bytes, 0
    while n_bytes > 0:
        count += 1
        n_bytes -= len(token(int(ids[-count])))
    return count


def _head(ids: np.ndarray, n_bytes: int, path: str) -> int:
    token, count = rank_encoding(path).decode_single_token_bytes, 0
    while n_bytes > 0:
        n_bytes -= len(token(int(ids[count])))
        count += 1
    return count


def join_parts(left: Part, right: Part, path: str) -> Part:
    """The encoding of two neighbouring parts as one text.

    A window grows from their border to the nearest sure piece start on each
    side. Pieces outside it are the same in the parts and in the whole, so
    their ids stay; only the window is encoded again. A part without a sure
    start lies in the window as a whole, so it waits without ids until then.
    """
    (a, a_ids), (b, b_ids) = left, right
    if a_ids is None and b_ids is None:
        return a + b, None
    cut_a = 0 if a_ids is None else _LAST_START.search(a).start()
    cut_b = len(b) if b_ids is None else _FIRST_START.search(b).start()
    ids = [_ids(a[cut_a:] + b[:cut_b], path)]
    if a_ids is not None:
        ids.insert(0, a_ids[: len(a_ids) - _tail(a_ids, len(a[cut_a:].encode()), path)])
    if b_ids is not None:
        ids.append(b_ids[_head(b_ids, len(b[:cut_b].encode()), path) :])
    return a + b, np.concatenate(ids)


def encode_tree(text: str, path: str, leaf: int = LEAF) -> np.ndarray:
    """The ids of a text, from the ids of its halves."""

    def part(start: int, end: int) -> Part:
        if end - start <= leaf:
            piece = text[start:end]
            return piece, _ids(piece, path) if _FIRST_START.search(piece) else None
        middle = (start + end) // 2
        return join_parts(part(start, middle), part(middle, end), path)

    whole, ids = part(0, len(text))
    return _ids(whole, path) if ids is None else ids


def decode_tree(ids: np.ndarray, path: str, leaf: int = LEAF) -> bytes:
    """The bytes of ids: halves are decoded and put one after the other."""
    if len(ids) <= leaf:
        return rank_encoding(path).decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_tree(ids[:middle], path, leaf) + decode_tree(ids[middle:], path, leaf)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded(text: Column, ranks: str | None = None, leaf: int = LEAF) -> Column:
    """The token ids of a text as a binary value of little-endian unsigned 32-bit integers.

    Ids are those of the whole text encoded at once, however long it is. A null
    or empty text gives an empty value. ``ranks`` is the path of a rank file
    that every executor can open; ``leaf`` is where halving stops.
    """
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            each = (t.as_py() for t in texts)
            yield pa.array([encode_tree(t, path, leaf).astype("<u4").tobytes() if t else b"" for t in each], pa.binary())

    return encode(text)


def decoded(ids: Column, ranks: str | None = None, leaf: int = LEAF) -> Column:
    """The bytes that ids from ``encoded`` stand for; null ids give an empty value."""
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in parts:
            each = (v.as_py() for v in values)
            yield pa.array([decode_tree(np.frombuffer(v, "<u4"), path, leaf) if v else b"" for v in each], pa.binary())

    return decode(ids)
