"""Readers for files on a shared file system (local paths, HDFS or object stores).

* :func:`read_lines` - one row per line of the text files under a path, with
  the file name. Spark's text reader splits large files across tasks and ends
  lines at LF, CR or CRLF; invalid UTF-8 is replaced like everywhere else.
* :func:`read_delimited` - a typed, headerless delimited scan with a fixed
  schema and no inference; malformed rows fail the job or are returned aside.
* :func:`list_files` - a recursive file inventory (path, name, length,
  modified) built from file metadata only; file contents are never read.
* :func:`list_tree` - the same with hidden files, listed by tasks.
* :func:`packed_splits` - a folder of tiny files read many to a split.
* :func:`pack_files` - every small file as one (path, content, n_bytes) row.

Apart from ``list_tree``, names starting with '_' or '.' are skipped, as Hadoop's file inputs do.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as pa_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomkit.functions.paths import base_name
from loomkit.sinks.fs import qualified
from loomkit.sinks.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line for every line of the text files at ``path`` (not recursive)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = "\t",
    strict: bool = True,
) -> DataFrame:
    """Headerless delimited text with a fixed schema; quotes are ordinary characters.

    With ``strict`` a row that does not fit the schema fails the job, whichever
    columns it reads. Otherwise such rows come back with null fields and their
    raw text in ``_corrupt``.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (
        spark.read.option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .schema(StructType(list(fields.fields)).add("_corrupt", "string"))
        .csv(path)
    )
    if not strict:
        return rows
    # The check names every column, because Spark converts only columns that are used.
    used = F.hash(*[f"`{n}`" for n in fields.names]).cast("string")
    failed = F.raise_error(F.concat(F.lit("malformed row: "), F.col("_corrupt"), F.lit(" "), used))
    return rows.filter(F.when(F.col("_corrupt").isNull(), True).otherwise(failed.cast("boolean"))).drop("_corrupt")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """path, name, length, modified for every visible file below ``root``, recursively."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listing = files.select("path", "length", F.col("modificationTime").alias("modified")).unionByName(empty_files(spark, root))
    return listing.select("path", base_name("path").alias("name"), "length", "modified")


def empty_files(spark: SparkSession, root: str) -> DataFrame:
    """path, length, modified of the visible empty files below ``root``, which Spark's file readers leave out."""
    below = F.substring("path", len(root.rstrip("/")) + 1, 2**31 - 1)
    empty = list_tree(spark, root).filter("length = 0").withColumn("below", below).filter(~F.col("below").rlike("/[_.]"))
    return empty.select(F.concat(F.lit(qualified(spark, root).rstrip("/")), "below").alias("path"), "length", "modified")


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """path, length, modified of every file below ``root``, hidden and empty ones included.

    Each level of folders is listed by one job, its folders spread over tasks.
    ``root`` is a path or a URI that Arrow's file systems open. What follows it
    in ``path`` are the names as they are stored: nothing in them is decoded.
    """
    root = root if root.strip("/") == "" else root.rstrip("/")

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = pa_fs.FileSystem.from_uri(root)
        top = top.rstrip("/")
        for batch in batches:
            for folder in batch.column("below").to_pylist():
                found = store.get_file_info(pa_fs.FileSelector(top + folder if top + folder else "/"))
                for at in range(0, len(found), 10_000):
                    part = found[at : at + 10_000]
                    columns = {
                        "below": [f.path[len(top) :] for f in part],
                        "is_dir": [f.type == pa_fs.FileType.Directory for f in part],
                        "length": [f.size or 0 for f in part],
                        "modified": pa.array([f.mtime for f in part], pa.timestamp("us", "UTC")),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    folders = spark.createDataFrame([("",)], "below string")
    files = None
    while files is None or not folders.isEmpty():
        spread = folders.repartition(spark.sparkContext.defaultParallelism)
        level = materialize(spread.mapInArrow(children, "below string, is_dir boolean, length long, modified timestamp"))
        found = level.filter("not is_dir").select(F.concat(F.lit(root.rstrip("/")), "below").alias("path"), "length", "modified")
        files = found if files is None else files.unionByName(found)
        folders = level.filter("is_dir").select("below")
    return files


@contextmanager
def packed_splits(spark: SparkSession) -> Iterator[None]:
    """Lets small files share input splits while reads run inside the ``with`` block.

    Spark by default makes at least one split per core, however small the files
    are. Here a split is filled up to ``spark.sql.files.maxPartitionBytes``.
    """
    least = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(least, None)
    spark.conf.set(least, "1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(least)
        else:
            spark.conf.set(least, before)


def pack_files(spark: SparkSession, root: str) -> DataFrame:
    """path, content, n_bytes: each visible file below ``root`` as one row, empty ones included."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "content", "length")
    empty = empty_files(spark, root).select("path", F.lit(b"").alias("content"), "length")
    return files.unionByName(empty).withColumnRenamed("length", "n_bytes")
