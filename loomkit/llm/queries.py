"""The corpus operators applied to whole tables, one function (spark, tables_dir) each.

Texts, ids and spans are summed up by lengths and checksums, so two runs can be
compared without moving the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import bpe, decontaminate, filter_audit, language_id, near_copies, near_duplicates, neighbours, sharding, suffix_dedup, token_files, token_lengths, window_dedup, word_runs
from loomkit.llm.rows import send_small_batches
from loomkit.sources.tables import read_table

SHARDS = 8


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot after a uniform shuffle into equal row counts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    hits = decontaminate.benchmark_hits(docs, items)
    ids = F.array_join(F.array_sort(hits["item_ids"].cast("array<string>")), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated"
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and the bytes decoded from them, as digests."""
    docs = read_table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", bpe.encoded(F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decoded(F.col("ids")).alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word windows of earlier documents, as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return window_dedup.remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids as read back from compressed files, as a checksum."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"))
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def context_limit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit keeps of the documents, in tokens."""
    return token_lengths.context_limits(token_lengths.length_histogram(read_table(spark, tables_dir, "documents")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), lambda i: i % 100 == 0)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    send_small_batches(spark)
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated 400-byte strings, as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_run_table(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeating words: their number, the longest one, and digests of all and of the text without repetitions."""
    found = word_runs.word_runs(docs)
    # By length, then the earlier start, then the shorter period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed_text")
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order of the filters."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return filter_audit.order_audit(filter_audit.text_failures(docs, labels), filter_audit.TEXT_FILTERS, ("good", "toxic"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles, and whether it is the one to keep."""
    send_small_batches(spark)
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))
