"""Word counts, inverted indexes and term weights over tokens.

Input is a token table as produced by :mod:`loomkit.sources.corpus` (one row
per token with its file in ``path``). Counting relies on Spark's partial
aggregation: each task combines its own tokens before the shuffle, so a very
frequent word costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions.paths import base_name


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """word, n: occurrences of each distinct token."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(tokens: DataFrame, doc: str = "path") -> DataFrame:
    """doc, word, n: occurrences of each token in each file."""
    return tokens.groupBy(doc, "word").agg(F.count(F.lit(1)).alias("n"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """word, doc, n with doc the file's own name: stage one of an inverted index."""
    named = tokens.select(base_name("path").alias("doc"), "word")
    return named.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("n"))


def posting_lists(counts: DataFrame) -> DataFrame:
    """word, postings (doc, n) ascending by doc, n_docs: stage two.

    A posting list holds one entry per file containing the word, so its size
    is bounded by the number of files; the flat table of stage one is the form
    to query when that is too large for one row.
    """
    return counts.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("n")))).alias("postings"),
        F.count(F.lit(1)).alias("n_docs"),
    )


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """rank, word, n for the k most frequent words, ties by the word's bytes.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by a
    merge of k rows per task; the ranking window then sees at most k rows.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n"
    )


def tfidf(per_file: DataFrame, n_files: int) -> DataFrame:
    """path, word, n, tf, idf, tfidf from per-file counts and the file count.

    tf = n / tokens of the file; idf = ln(n_files / files containing the word).
    """
    file_tokens = per_file.groupBy("path").agg(F.sum("n").alias("file_tokens"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return (
        per_file.join(file_tokens, "path")
        .join(doc_freq, "word")
        .select(
            "path",
            "word",
            "n",
            (F.col("n") / F.col("file_tokens")).alias("tf"),
            F.log(F.lit(float(n_files)) / F.col("df")).alias("idf"),
        )
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )
