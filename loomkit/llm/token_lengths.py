"""Exact statistics of document lengths in tokens, for choosing a context limit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.rows import written
from loomkit.llm.tokens import rank_encoding

#: Lengths that are summed up together before sums run over all lengths.
SPAN = 1024


def length_histogram(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """One row per encoded length that occurs: ``n_tokens`` and ``n_docs``.

    A null or empty text has length 0. An empty table gives no rows.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = rank_encoding(path).encode_ordinary
        for texts in parts:
            yield pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return docs.select(count(F.col(f"`{text}`")).alias("n_tokens")).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length, taken as a context limit, keeps of the corpus.

    Adds to the histogram, for limit L = ``n_tokens``:

    - ``docs_over``: documents longer than L, which a limit of L would cut.
    - ``share_within``: the share of documents of L tokens or fewer, so the
      least L with a share of q or more is the q-quantile of lengths.
    - ``tokens_within``: all tokens of documents of L tokens or fewer.
    - ``tokens_kept``: tokens left when every document is cut to L tokens.
    - ``total_docs``, ``total_tokens``: for the whole corpus.

    Limits between two lengths follow from the next smaller length's row:
    ``tokens_kept`` + (limit - L) * ``docs_over``. Suffix sums run over spans
    of lengths first and then inside each span, so no task sorts all lengths.
    """
    histogram = written(histogram)
    tokens = F.col("n_tokens") * F.col("n_docs")
    spans = histogram.groupBy(F.floor(F.col("n_tokens") / SPAN).alias("span")).agg(
        F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")
    )
    every, above = Window.orderBy(F.desc("span")), Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = spans.select(
        "span",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(whole).alias("total_docs"),
        F.sum("tokens").over(whole).alias("total_tokens"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    each = histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN)).join(sums, "span")
    over = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")
    beyond = F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_above")
    each = each.withColumn("docs_over", over).withColumn("tokens_within", F.col("total_tokens") - beyond)
    return each.select(
        "n_tokens",
        "n_docs",
        "docs_over",
        (1 - F.col("docs_over") / F.col("total_docs")).alias("share_within"),
        "tokens_within",
        (F.col("tokens_within") + F.col("n_tokens") * F.col("docs_over")).alias("tokens_kept"),
        "total_docs",
        "total_tokens",
    )
