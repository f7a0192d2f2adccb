"""A folder tree of text files, stored as rows of (path, modified, content).

File-based jobs read a folder the way a Hadoop text input does: only the
folder's own files, not its subfolders, and never names starting with '_' or
'.'. These helpers select such files and turn their bytes into lines and
tokens with the rules of :mod:`loomkit.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.paths import base_name, is_hidden_name, parent_folder, under_root
from loomkit.functions.text import decode_utf8, split_lines, split_tokens


def folder_files(files: DataFrame, folder: str, *, include_hidden: bool = False) -> DataFrame:
    """The files directly inside ``folder`` (no subfolders), hidden names skipped."""
    folder = folder.rstrip("/") or "/"
    out = files.filter(under_root("path", folder)).filter(parent_folder("path") == folder)
    if not include_hidden:
        out = out.filter(~is_hidden_name(base_name("path")))
    return out


def tree_files(files: DataFrame, root: str, *, include_hidden: bool = True) -> DataFrame:
    """Every file below ``root`` at any depth."""
    out = files.filter(under_root("path", root))
    if not include_hidden:
        out = out.filter(~is_hidden_name(base_name("path")))
    return out


def visible_files(files: DataFrame) -> DataFrame:
    """All files whose own name is not hidden."""
    return files.filter(~is_hidden_name(base_name("path")))


def decoded(files: DataFrame, *keep: str) -> DataFrame:
    """The kept columns and ``text``, each file decoded once."""
    return files.select(*keep, decode_utf8("content").alias("text"))


def file_lines(files: DataFrame, *keep: str) -> DataFrame:
    """One row per decoded line: the kept columns, line_no (from 1) and line."""
    names = [c for c in ("path", *keep) if c != "content"]
    return decoded(files, *names).select(
        *names, F.posexplode(split_lines("text")).alias("pos0", "line")
    ).select(*names, (F.col("pos0") + 1).cast("bigint").alias("line_no"), "line")


def line_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token: the kept columns, pos (from 0 in its line) and word."""
    cols = [F.col(c) for c in keep]
    return lines.select(*cols, F.posexplode(split_tokens("line")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def folder_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Tokens of a folder's visible files: path, line_no, pos, word."""
    lines = file_lines(folder_files(files, folder))
    return line_tokens(lines, "path", "line_no")


def file_words(files: DataFrame) -> DataFrame:
    """Tokens without positions (path, word): the cheap form for counting."""
    return decoded(files, "path").select(
        "path", F.explode(split_lines("text")).alias("line")
    ).select("path", F.explode(split_tokens("line")).alias("word"))
