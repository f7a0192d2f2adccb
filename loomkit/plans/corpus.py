"""Jobs over the text corpus: a folder tree of files stored in the text_files table.

Every job reads the table through :mod:`loomkit.sources.corpus`, so filters on
``path`` reach the Parquet scan and only the needed columns are read. Jobs that
write files take an output folder, or a fresh one below the session's shared
folder, and fail rather than overwrite an existing folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.paths import base_name, parent_folder
from loomkit.functions.text import count_tokens, decode_utf8, has_bom, split_lines, split_tokens
from loomkit.operators import words
from loomkit.operators.routing import with_hash_bucket
from loomkit.sinks.files import file_lines, write_bucket_files, write_tsv_file
from loomkit.sinks.workspace import fresh_dir, materialize
from loomkit.sources import corpus
from loomkit.sources.tables import read_table

WORDS_FOLDER = "/corpus/words"
LINES_FOLDER = "/corpus/lines"
KV_FOLDER = "/corpus/kv"
ROSTER_FOLDER = "/corpus/roster"
CORPUS_ROOT = "/corpus"


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def folder_word_counts(spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER) -> DataFrame:
    """word, n over the visible files directly inside ``folder``."""
    files = corpus.folder_files(text_files(spark, tables_dir), folder)
    return words.word_count(corpus.file_words(files))


def word_count_one_file(
    spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER, out_dir: str | None = None
) -> DataFrame:
    """Word count written as one TSV file (word TAB n, by word bytes); returns what was written.

    The file is not parsed again: Spark's reader drops a U+FEFF that starts a file, which a word can.
    """
    out_dir = out_dir or fresh_dir(spark, "word-count")
    counts = materialize(folder_word_counts(spark, tables_dir, folder))
    write_tsv_file(counts, out_dir, ["word"], ["word", "n"])
    return counts


def word_count_hash_files(
    spark: SparkSession,
    tables_dir: str,
    n_files: int = 2,
    folder: str = WORDS_FOLDER,
    out_dir: str | None = None,
) -> DataFrame:
    """Word count written as n TSV files placed by the byte hash; returns what was written, with the file number."""
    out_dir = out_dir or fresh_dir(spark, "word-count-hash")
    counts = materialize(with_hash_bucket(folder_word_counts(spark, tables_dir, folder), "word", n_files))
    write_bucket_files(counts, out_dir, "bucket", n_files, ["word"], ["word", "n"])
    return counts.select("word", "n", F.col("bucket").cast("int").alias("bucket"))


def tokenize_lines(spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER) -> DataFrame:
    """path, line_no, pos, word for every token of the folder's files."""
    return corpus.folder_tokens(text_files(spark, tables_dir), folder)


def word_count_per_file(spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER) -> DataFrame:
    """path, word, n."""
    files = corpus.folder_files(text_files(spark, tables_dir), folder)
    return words.word_count_per_file(corpus.file_words(files))


def inverted_index_build(
    spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER, out_dir: str | None = None
) -> DataFrame:
    """Writes the (word, doc, n) table and the posting lists; returns the posting lists."""
    out_dir = out_dir or fresh_dir(spark, "inverted-index")
    files = corpus.folder_files(text_files(spark, tables_dir), folder)
    counts = words.term_counts(corpus.file_words(files))
    counts.write.mode("errorifexists").parquet(f"{out_dir}/term_counts")
    stored = spark.read.parquet(f"{out_dir}/term_counts")
    words.posting_lists(stored).write.mode("errorifexists").parquet(f"{out_dir}/postings")
    return spark.read.parquet(f"{out_dir}/postings")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100, folder: str = WORDS_FOLDER) -> DataFrame:
    """rank, word, n for the k most frequent words."""
    return words.top_words(folder_word_counts(spark, tables_dir, folder), k)


def tfidf_per_file(spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER) -> DataFrame:
    """path, word, n, tf, idf, tfidf over the folder's files with at least one token."""
    per_file = materialize(word_count_per_file(spark, tables_dir, folder))
    n_files = per_file.select(F.count_distinct("path")).first()[0]
    return words.tfidf(per_file, n_files)


def hash_bucket_balance(
    spark: SparkSession, tables_dir: str, n: int = 16, folder: str = WORDS_FOLDER
) -> DataFrame:
    """bucket, n_words, n_tokens for every bucket 0..n-1 of the byte hash."""
    counts = with_hash_bucket(folder_word_counts(spark, tables_dir, folder), "word", n)
    per_bucket = counts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("n").cast("bigint").alias("n_tokens")
    )
    all_buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def corpus_folder_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """folder, n_files, n_bytes, n_lines, n_tokens, n_words over visible files.

    Each file is decoded once and gives one row for itself, without a word, and
    one for each token; both are combined per folder and word in the task that read them.
    """
    files = corpus.visible_files(text_files(spark, tables_dir)).select(
        parent_folder("path").alias("folder"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        split_lines(decode_utf8("content")).alias("lines"),
    )
    words_of = F.flatten(F.transform("lines", split_tokens))
    rows = files.select(
        "folder", "n_bytes", F.size("lines").alias("n_lines"), F.posexplode(F.concat(F.array(F.lit(None)), words_of)).alias("at", "word")
    )
    own = F.col("at") == 0
    per_word = rows.groupBy("folder", "word").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(own, F.col("n_bytes"))).alias("bytes"), F.sum(F.when(own, F.col("n_lines"))).alias("lines")
    )
    token = F.col("word").isNotNull()
    return per_word.groupBy("folder").agg(
        F.sum(F.when(~token, F.col("n"))).alias("n_files"),
        F.sum("bytes").alias("n_bytes"),
        F.sum("lines").alias("n_lines"),
        F.coalesce(F.sum(F.when(token, F.col("n"))), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count("word").alias("n_words"),
    )


def text_file_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding and line-end report per visible file."""
    files = corpus.visible_files(text_files(spark, tables_dir))
    text = decode_utf8("content")
    raw_hex = F.hex(F.substring(F.col("content"), 4, 2147483647))
    raw_hex = F.when(has_bom("content"), raw_hex).otherwise(F.hex("content"))
    # Replacement characters that were already valid U+FFFD (EF BF BD) in the bytes,
    # counted on byte boundaries of the hex text.
    valid_fffd = F.regexp_count(raw_hex, F.lit(r"\G(?:[0-9A-F]{2})*?EFBFBD"))
    decoded_fffd = F.regexp_count(text, F.lit("\ufffd"))
    crlf = F.regexp_count(text, F.lit(r"\r\n"))
    cr = F.regexp_count(text, F.lit(r"\r(?!\n)"))
    lf = F.regexp_count(text, F.lit(r"(?<!\r)\n"))
    kinds = (crlf > 0).cast("int") + (cr > 0).cast("int") + (lf > 0).cast("int")
    line_end = (
        F.when(kinds == 0, F.lit("none"))
        .when(kinds > 1, F.lit("mixed"))
        .when(crlf > 0, F.lit("crlf"))
        .when(cr > 0, F.lit("cr"))
        .otherwise(F.lit("lf"))
    )
    return files.select(
        "path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        has_bom("content").alias("has_bom"),
        (decoded_fffd - valid_fffd).cast("bigint").alias("n_invalid"),
        line_end.alias("line_end"),
        text.rlike(r"[\r\n]\z").alias("final_newline"),
        F.size(split_lines(text)).cast("bigint").alias("n_lines"),
    )


def kv_lines(spark: SparkSession, tables_dir: str, folder: str = KV_FOLDER) -> DataFrame:
    """key, value of each line, split at the first space."""
    from loomkit.functions.text import split_first

    lines = corpus.file_lines(corpus.folder_files(text_files(spark, tables_dir), folder))
    key, value = split_first(F.col("line"), " ")
    return lines.select(key.alias("key"), value.alias("value"))


def key_value_line_counts(spark: SparkSession, tables_dir: str, folder: str = KV_FOLDER) -> DataFrame:
    """key, n_lines, n_empty_values."""
    return kv_lines(spark, tables_dir, folder).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("value") == "").cast("bigint")).alias("n_empty_values"),
    )


def kv_values_per_key(spark: SparkSession, tables_dir: str, folder: str = KV_FOLDER) -> DataFrame:
    """key, n_values, values (distinct, ascending by bytes)."""
    pairs = kv_lines(spark, tables_dir, folder).distinct()
    return pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )


def line_batches(spark: SparkSession, tables_dir: str, n: int = 3, folder: str = LINES_FOLDER) -> DataFrame:
    """doc, batch, first_line, n_lines, n_tokens for batches of n consecutive lines."""
    files = corpus.folder_files(text_files(spark, tables_dir), folder)
    lines = corpus.file_lines(files).withColumn("doc", base_name("path"))
    batched = lines.withColumn("batch", F.floor((F.col("line_no") - 1) / F.lit(n)).cast("bigint"))
    return batched.groupBy("doc", "batch").agg(
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(count_tokens("line")).cast("bigint").alias("n_tokens"),
    )


def file_inventory(spark: SparkSession, tables_dir: str, root: str = CORPUS_ROOT) -> DataFrame:
    """path, name, folder, length, modified for every file below ``root``, hidden ones included."""
    files = corpus.tree_files(text_files(spark, tables_dir), root, include_hidden=True)
    return files.select(
        "path",
        base_name("path").alias("name"),
        parent_folder("path").alias("folder"),
        F.octet_length("content").cast("bigint").alias("length"),
        "modified",
    )


def pack_files_table(
    spark: SparkSession, tables_dir: str, root: str = CORPUS_ROOT, out_dir: str | None = None
) -> DataFrame:
    """Writes (path, content, n_bytes) of every visible file below ``root`` as one table."""
    out_dir = out_dir or fresh_dir(spark, "packed-files")
    files = corpus.tree_files(text_files(spark, tables_dir), root, include_hidden=False)
    packed = files.select("path", "content", F.octet_length("content").cast("bigint").alias("n_bytes"))
    packed.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# Target size of a compacted file, and the largest size it may reach.
COMPACT_TARGET_BYTES = 64 * 1024 * 1024


def compact_small_files(
    spark: SparkSession,
    tables_dir: str,
    folder: str = LINES_FOLDER,
    out_dir: str | None = None,
    target_bytes: int = COMPACT_TARGET_BYTES,
) -> DataFrame:
    """Rewrites the folder's lines as ceil(bytes / target) LF-terminated files; returns line, n read back.

    Rows are dealt round-robin over the output files, so each file gets an
    even share of lines and about ``target_bytes`` of text.
    """
    out_dir = out_dir or fresh_dir(spark, "compacted")
    lines = corpus.file_lines(corpus.folder_files(text_files(spark, tables_dir), folder)).select("line")
    total = lines.select(F.sum(F.octet_length("line") + 1)).first()[0] or 0
    n_files = max(1, -(-int(total) // target_bytes))
    lines.repartition(n_files).select(file_lines(F.col("line"))).write.mode("errorifexists").text(out_dir)
    back = spark.read.option("lineSep", "\n").text(out_dir).withColumnRenamed("value", "line")
    return back.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def duplicate_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """paths, n_files, n_bytes for each non-empty content held by two or more files.

    Files are grouped by SHA-256 and size, so contents never leave the scan.
    """
    files = text_files(spark, tables_dir).filter(F.octet_length("content") > 0)
    keyed = files.select(
        "path", F.sha2("content", 256).alias("digest"), F.octet_length("content").alias("size")
    )
    groups = keyed.groupBy("digest", "size").agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("n_files")
    )
    return groups.filter(F.col("n_files") > 1).select(
        "paths", "n_files", F.col("size").cast("bigint").alias("n_bytes")
    )


def roster_rows(spark: SparkSession, tables_dir: str, folder: str = ROSTER_FOLDER) -> DataFrame:
    """Every roster line with its typed fields and a ``good`` flag."""
    from loomkit.functions.numbers import strict_int

    lines = corpus.file_lines(corpus.folder_files(text_files(spark, tables_dir), folder))
    fields = F.split(F.col("line"), "\t", -1)
    typed = lines.select(
        "path",
        "line_no",
        "line",
        F.size(fields).alias("n_fields"),
        strict_int(F.try_element_at(fields, F.lit(1))).alias("id"),
        F.try_element_at(fields, F.lit(2)).alias("name"),
        strict_int(F.try_element_at(fields, F.lit(3))).alias("score"),
        strict_int(F.try_element_at(fields, F.lit(4))).alias("cap"),
    )
    good = (
        (F.col("n_fields") == 4)
        & F.col("id").isNotNull()
        & F.col("score").isNotNull()
        & F.col("cap").isNotNull()
    )
    return typed.withColumn("good", good)


def roster_tsv_load(
    spark: SparkSession, tables_dir: str, folder: str = ROSTER_FOLDER, out_dir: str | None = None
) -> DataFrame:
    """Writes typed roster rows and a quarantine of malformed lines; returns the typed rows."""
    out_dir = out_dir or fresh_dir(spark, "roster")
    rows = roster_rows(spark, tables_dir, folder)
    rows.filter(~F.col("good")).select("path", "line_no", "line").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    rows.filter(F.col("good")).select("path", "line_no", "id", "name", "score", "cap").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


def heavy_hitter_words_approx(
    spark: SparkSession, tables_dir: str, share: float = 0.01, folder: str = WORDS_FOLDER
) -> DataFrame:
    """word, n_est for words making up at least ``share`` of all tokens, from one pass.

    A frequent-items sketch of fixed size counts the words. Its estimates are never
    below the true count and exceed it by a fifth of the threshold at most.
    """
    tracked = max(10_000, math.ceil(20 / share))
    tokens = corpus.file_words(corpus.folder_files(text_files(spark, tables_dir), folder))
    top = F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {tracked})")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.filter(F.col("count") >= share * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").alias("n_est")
    )


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """folder, n_words_est: HyperLogLog++ distinct tokens per folder of visible files."""
    files = corpus.visible_files(text_files(spark, tables_dir)).select(
        parent_folder("path").alias("path"), "content"
    )
    tokens = corpus.file_words(files)
    return tokens.groupBy(F.col("path").alias("folder")).agg(
        F.approx_count_distinct("word", rsd).alias("n_words_est")
    )
