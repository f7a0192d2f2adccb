"""Text-file writers with an exact layout, and readers that check it.

* :func:`write_tsv_file` writes one headerless TSV file ordered by key bytes.
  The aggregation upstream stays parallel; only the final sort and write run
  in one task, because one file means one writer.
* :func:`write_bucket_files` writes n files where file i holds exactly the
  rows whose bucket is i, each ordered by key. ``repartitionById`` sends
  bucket i to partition i, so part-0000i is bucket i.
* :func:`read_lines_with_position` reads text files back with each line's
  file name and line number, without funnelling a file through one row.

Keys compare by their UTF-8 bytes, which is Spark's default string order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_NUMBER = r"part-([0-9]{5})"


def tsv_line(columns: Sequence[str]) -> Column:
    """Fields joined by TAB; a null field is written empty, not skipped."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def file_lines(line: Column) -> Column:
    """Lines to write, in the order of their partition, one partition to a file.

    Readers drop one U+FEFF at the start of a file as its byte-order mark, so a
    first line that starts with U+FEFF gets a mark before it.
    """
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    return F.when(first & line.startswith("\ufeff"), F.concat(F.lit("\ufeff"), line)).otherwise(line).alias("value")


def write_tsv_file(df: DataFrame, path: str, order_by: Sequence[str], columns: Sequence[str]) -> None:
    """One TSV file at ``path`` (a new folder), rows ascending by ``order_by``."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(file_lines(tsv_line(columns)))
        .write.mode("errorifexists")
        .text(path)
    )


def write_bucket_files(
    df: DataFrame,
    path: str,
    bucket: str,
    n: int,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> None:
    """n TSV files at ``path``: file i holds exactly bucket i, ascending by ``order_by``.

    A bucket outside 0..n-1 fails the job instead of wrapping around. A bucket
    with no rows still gets its (empty) file.
    """
    b = F.col(bucket).cast("int")
    checked = F.when((b >= 0) & (b < n), b).otherwise(
        F.raise_error(F.concat(F.lit("bucket out of range: "), b.cast("string")))
    )
    (
        df.withColumn(bucket, checked)
        .repartitionById(n, F.col(bucket))
        .sortWithinPartitions(*order_by)
        .select(file_lines(tsv_line(columns)))
        .write.mode("errorifexists")
        .text(path)
    )
    _add_empty_bucket_files(df.sparkSession, path, n)


def _add_empty_bucket_files(spark: SparkSession, path: str, n: int) -> None:
    """Creates an empty part file for every bucket that received no rows."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    present = set()
    for status in fs.listStatus(hpath):
        m = re.match(PART_NUMBER, status.getPath().getName())
        if m:
            present.add(int(m.group(1)))
    for i in range(n):
        if i not in present:
            fs.create(jvm.org.apache.hadoop.fs.Path(hpath, f"part-{i:05d}-empty.txt"), False).close()


def part_number(file_name: Column) -> Column:
    """The number i of a part-0000i file name."""
    return F.regexp_extract(file_name, PART_NUMBER, 1).cast("int")


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """file_name, position (line number from 1 within its file) and line.

    A large file is read as several splits in parallel. Each split's lines
    get consecutive ids in read order, so a line's number is its offset in
    the split plus the lines of the file's earlier splits; the per-split
    table is small (one row per split).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    before = F.sum("n").over(
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("lines_before", F.coalesce(before, F.lit(0)))
    return raw.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_id") + F.col("lines_before") + 1).alias("position"),
        "line",
    )


def split_tsv_from_end(line: Column, names: Sequence[str]) -> list[Column]:
    """Splits ``key TAB v1 ... TAB vk`` at its last k TABs, so the key may hold TABs."""
    k = len(names) - 1
    pattern = r"(?s)^(.*)" + r"\t([^\t]*)" * k + r"$"
    return [F.regexp_extract(line, pattern, i + 1).alias(n) for i, n in enumerate(names)]


def read_tsv(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Reads back a TSV written by this module, casting each field."""
    fields = split_tsv_from_end(F.col("value"), names)
    return spark.read.option("lineSep", "\n").text(path).select(*fields).select(
        *[F.col(n).cast(t).alias(n) for n, t in zip(names, types)]
    )
