"""Jobs that look words up in the prose files of the text corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.text import split_first
from loomkit.operators.routing import mentions
from loomkit.plans.corpus import KV_FOLDER, WORDS_FOLDER, text_files
from loomkit.sinks.workspace import materialize
from loomkit.sources import corpus


def prose_words(spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER) -> DataFrame:
    """path, line_no and words: the non-empty tokens of each line, in order."""
    lines = corpus.file_lines(corpus.folder_files(text_files(spark, tables_dir), folder))
    return lines.select("path", "line_no", F.array_remove(F.split("line", " "), "").alias("words"))


def glossary_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, n_lines and n_files: in how many prose lines and files each key of the kv files stands, also inside words.

    A key has no space, so it is looked up in the distinct words, not in the lines.
    """
    pairs = corpus.file_lines(corpus.folder_files(text_files(spark, tables_dir), KV_FOLDER))
    terms = materialize(pairs.select(split_first("line")[0].alias("term")).filter("term <> ''").distinct())
    found = prose_words(spark, tables_dir).select("path", "line_no", F.explode(F.array_distinct("words")).alias("word"))
    placed = materialize(found)
    held = placed.join(mentions(placed, "word", terms, "term"), "word").groupBy("term", "path").agg(F.count_distinct("line_no").alias("n"))
    counts = held.groupBy("term").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
    return terms.join(counts, "term", "left").fillna(0, ["n_lines", "n_files"])


def file_search(spark: SparkSession, tables_dir: str, queries: Sequence[str] = ("velo", "Velo velo", "velo, 😀"), k: int = 10) -> DataFrame:
    """query, rank, path and score of the ``k`` best prose files for each query, by the BM25 formula.

    A file counts for a query if it has one of its words. The usual constants
    1.2 and 0.75 weigh repeated words and long files.
    """
    per_file = materialize(prose_words(spark, tables_dir).select("path", F.explode("words").alias("word")).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")))
    wanted = [(q, w) for q in dict.fromkeys(queries) for w in dict.fromkeys(q.split(" ")) if w]
    asked = F.broadcast(spark.createDataFrame(wanted, "query string, word string"))
    lengths = materialize(per_file.groupBy("path").agg(F.sum("n").alias("length")))
    files, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    hits = per_file.join(asked.select("word").distinct(), "word")
    in_files = hits.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = hits.join(in_files, "word").join(lengths, "path").join(asked, "word")
    rarity = F.log(1 + (files - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = F.col("n") * 2.2 / (F.col("n") + 1.2 * (0.25 + 0.75 * F.col("length") / (mean or 1.0)))
    scores = scored.groupBy("query", "path").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "path"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "rank", "path", "score")


def word_pairs(spark: SparkSession, tables_dir: str, n_min: int = 5) -> DataFrame:
    """first, second, n and score of neighbouring words that occur together ``n_min`` times or more.

    The score is the logarithm of how much more often they do than by chance.
    """
    words, n = F.col("words"), F.size("words")
    neighbours = F.arrays_zip(F.slice(words, 1, n - 1).alias("first"), F.slice(words, 2, n - 1).alias("second"))
    pairs = prose_words(spark, tables_dir).filter(n > 1).select(F.inline(neighbours).alias("first", "second"))
    counts = materialize(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    starts = counts.groupBy("first").agg(F.sum("n").alias("a"))
    ends = counts.groupBy("second").agg(F.sum("n").alias("b"))
    often = counts.filter(F.col("n") >= n_min).join(starts, "first").join(ends, "second")
    return often.select("first", "second", "n", F.log(F.col("n") / F.col("a") * F.lit(float(total)) / F.col("b")).alias("score"))
