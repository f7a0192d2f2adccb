"""Jobs over real folders on a shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.listing import directory_summary
from loomkit.operators.words import word_count
from loomkit.sinks.workspace import materialize
from loomkit.sources import corpus
from loomkit.sources.files import list_tree, packed_splits


def word_count_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """word, n over a folder's own visible files, and n_splits, the input splits they were read in."""
    with packed_splits(spark):
        files = spark.read.format("binaryFile").load(folder)
        n_splits = files.rdd.getNumPartitions()
        counts = materialize(word_count(corpus.file_words(files)))
    return counts.withColumn("n_splits", F.lit(n_splits).cast("bigint"))


def folder_listing_summary(spark: SparkSession, root: str) -> DataFrame:
    """name, is_file, n_files, n_bytes of each direct child of ``root`` that is or holds a file."""
    return directory_summary(list_tree(spark, root), root)
