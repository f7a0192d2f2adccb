"""Plain-Python versions of the text rules, used as the expected answers in tests."""

from __future__ import annotations

import re

BOM = b"\xef\xbb\xbf"


def decode(content: bytes) -> str:
    if content.startswith(BOM):
        content = content[3:]
    return content.decode("utf-8", "replace")


def lines(text: str) -> list[str]:
    if text == "":
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


def tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    kept = line.rstrip(" ")
    if kept == "":
        return []
    return kept.split(" ")


def text_hash(word: str) -> int:
    h = 1
    for b in word.encode("utf-8"):
        h = (31 * h + (b - 256 if b >= 128 else b)) & 0xFFFFFFFF
    return h & 0x7FFFFFFF


def folder_of(path: str) -> str:
    return path.rsplit("/", 1)[0]


def name_of(path: str) -> str:
    return path.rsplit("/", 1)[1]


def in_folder(path: str, folder: str) -> bool:
    return folder_of(path) == folder and not name_of(path).startswith(("_", "."))


INT_TEXT = re.compile(r"[+-]?[0-9]+")


def strict_int(text: str | None, bits: int) -> int | None:
    if text is None or not INT_TEXT.fullmatch(text):
        return None
    v = int(text)
    if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def traffic_parse(line: str | None):
    """(reason, phone, up, down, fields) for one gateway line."""
    if line is None:
        return ("null_line", None, None, None, [])
    fields = line.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return ("too_few_fields", None, None, None, fields)
    up = strict_int(fields[-3], 64)
    if up is None:
        return ("bad_up", None, None, None, fields)
    down = strict_int(fields[-2], 64)
    if down is None:
        return ("bad_down", None, None, None, fields)
    return (None, fields[1], up, down, fields)
