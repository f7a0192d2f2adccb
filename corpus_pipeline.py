"""From raw documents to token ids: the corpus operators as stages of one run.

A stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last one returns token ids. Each result is
written to the shared folder and read again, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import bpe, decontaminate, language_id, near_duplicates, suffix_dedup
from loomkit.llm.rows import send_small_batches, written
from loomkit.sources.tables import read_table


def set_aside(docs: DataFrame, *results: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with other names for columns that an operator would replace, and the columns that restore them."""
    names = {c: f"own {c}" for c in docs.columns if c in results}
    return docs.withColumnsRenamed(names), [F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents whose text has no language: null, empty or without letters.

    Without any labelled document no language can be told, and all texts with letters stay.
    """
    send_small_batches(spark)
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    named, own = set_aside(docs, "lang_pred", "score")
    found = language_id.identify(named, model)
    return found.filter(found["lang_pred"] != language_id.UNDETERMINED).select(own)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies."""
    send_small_batches(spark)
    copies = near_duplicates.near_duplicates(docs).filter("doc_id <> class_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages of 400 bytes or more that stand in several places out of the texts.

    Every document stays, with the text that is left.
    """
    send_small_batches(spark)
    named, own = set_aside(docs, "kept", "n_bytes", "n_removed", "n_spans")
    cut = suffix_dedup.remove_repeated_strings(named, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return cut.withColumns({"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}).select(own)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more stands in benchmark items."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark")).filter("contaminated")
    return docs.join(hits.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``token_ids`` of each document, their number, and whether they decode to the same text."""
    send_small_batches(spark)
    ids = docs.select("doc_id", "text", bpe.encoded(F.col("text")).alias("token_ids"))
    back = ids.withColumn("decoded", bpe.decoded(F.col("token_ids")))
    return back.select(
        "doc_id",
        "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
