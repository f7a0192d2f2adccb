"""Small metadata files through the Hadoop FileSystem API.

Used for commit logs and markers: a few bytes per file, written by the Spark
driver to the same shared storage that the executors write data to. Creating
a file that must not exist yet is atomic on HDFS and object stores with
conditional writes, which makes it a safe commit point.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark's readers name it."""
    return _fs(spark, path).makeQualified(_path(spark, path)).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new small UTF-8 file; fails if the file already exists.

    The text goes to a file of another name first, so that ``path`` is never seen half written.
    """
    draft = f"{path}.{uuid.uuid4().hex}.part"
    out = _fs(spark, path).create(_path(spark, draft), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = _fs(spark, path).makeQualified(_path(spark, path))
    context = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context.rename(_path(spark, draft), target, never_replace)


def read_text(spark: SparkSession, path: str) -> str:
    """Reads a small UTF-8 file."""
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        chunks = []
        buf = spark._jvm.java.io.ByteArrayOutputStream()
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 4096, False)
        chunks.append(bytes(buf.toByteArray()))
        return b"".join(chunks).decode("utf-8")
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder with all that is in it; callers pass only folders that they have written themselves."""
    _fs(spark, path).delete(_path(spark, path), True)
