"""Streaming word count over arriving text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomkit.operators.words import word_count
from loomkit.plans.merges import word_store
from loomkit.sources import corpus
from loomkit.streaming.common import TEXT_FILES_SCHEMA, arriving_files, start

WORDS_FOLDER = "/corpus/words"


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    folder: str = WORDS_FOLDER,
    until_caught_up: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps the word count of ``folder`` current as (path, modified, content) rows arrive.

    Each micro-batch counts the words of its files that the store has not
    merged yet (by path) and commits the counts under its batch id, so a file
    is counted once even if it arrives again or a batch is replayed.
    """
    store = word_store(spark, f"{state_dir}/store")
    files = corpus.folder_files(arriving_files(spark, source_dir, TEXT_FILES_SCHEMA, max_files_per_trigger), folder)

    def commit(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}"
        if store.has_batch(name):
            return
        fresh = batch.dropDuplicates(["path"])
        seen = store.seen_ids()
        if seen is not None:
            fresh = fresh.join(seen, "path", "left_anti")
        fresh = fresh.persist()
        try:
            store.merge(name, word_count(corpus.file_words(fresh)), seen=fresh.select("path"))
        finally:
            fresh.unpersist()

    return start(files.writeStream.foreachBatch(commit), f"{state_dir}/checkpoint", until_caught_up)


def word_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """word, n as committed so far."""
    current = word_store(spark, f"{state_dir}/store").current()
    if current is None:
        return spark.createDataFrame([], "word string, n bigint")
    return current.select("word", F.col("n").cast("bigint").alias("n"))
