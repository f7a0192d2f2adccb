"""Path helpers for slash-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The part after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """The part before the last '/' ('' for '/x')."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def is_hidden_name(name: Column | str) -> Column:
    """Names starting with '_' or '.' are hidden from file-based jobs."""
    name = _col(name)
    return name.startswith("_") | name.startswith(".")


def under_root(path: Column | str, root: str) -> Column:
    """True for paths strictly below ``root`` at any depth."""
    prefix = "/" if root == "/" else root.rstrip("/") + "/"
    return _col(path).startswith(prefix)


def child_path(root: str, name: Column) -> Column:
    """``root/name``, or ``/name`` when root is '/'."""
    prefix = "/" if root == "/" else root.rstrip("/") + "/"
    return F.concat(F.lit(prefix), name)


def ancestor_folders(folder: Column | str) -> Column:
    """Array of a folder and all its ancestors, '/' included.

    '/user/a' gives ['/', '/user', '/user/a']; '' (the folder of '/x') gives ['/'].
    """
    folder = _col(folder)
    parts = F.split(folder, "/", -1)
    n = F.size(parts)
    prefixes = F.transform(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    return F.array_distinct(F.concat(F.array(F.lit("/")), F.filter(prefixes, lambda p: p != "")))


def ceil_div(a: Column, b: Column) -> Column:
    """Integer ceil(a / b) for non-negative a and positive b; 0 when a is 0."""
    top = a + b - 1
    return F.when(a <= 0, F.lit(0).cast("bigint")).otherwise(
        ((top - F.pmod(top, b)) / b).cast("bigint")
    )
