"""Carrying a table's own columns through an operator without name clashes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sinks.workspace import fresh_dir

#: Text bytes that one numpy pass handles; a longer text is a pass of its own.
PASS_BYTES = 300_000
#: Rows of whole texts that go to Python at once.
BATCH_ROWS = 1000


def send_small_batches(spark: SparkSession) -> None:
    """Sets the session to Arrow batches of ``BATCH_ROWS`` rows.

    Spark's 10,000 rows suit numbers. With whole texts they take tens of
    megabytes, several times over in the executor and in each Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def packed(df: DataFrame, **keys: str) -> DataFrame:
    """``row`` (a struct of all columns of ``df``) and the named key columns.

    An operator works on ``row`` and its own columns, so input columns can have any names.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    return df.select(row, *[F.col(f"`{c}`").alias(k) for k, c in keys.items()])


def unpacked(df: DataFrame, *results: str) -> DataFrame:
    """The columns inside ``row``, then the result columns; a result replaces an input column of its name."""
    own = [c for c in df.schema["row"].dataType.names if c not in results]
    return df.select(*[F.col("row")[c].alias(c) for c in own], *results)


def passes(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = PASS_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into runs of rows with about ``most`` bytes of text each."""
    for batch in batches:
        at, size = 0, 0
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        for i, n in enumerate(lengths):
            if size and size + n > most:
                yield batch.slice(at, i - at)
                at, size = i, 0
            size += int(n)
        if at < batch.num_rows:
            yield batch.slice(at)


def written(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into a table in the shared folder and reads it from there.

    Lineage ends at the table, so a lost executor costs no earlier stage, and
    Spark plans later joins by the table's real size.
    """
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
