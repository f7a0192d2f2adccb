"""Jobs over a recursive file-system listing (fs_listing).

The listing has one row per path with is_dir, length, owner, permission,
replication and block size. These jobs answer storage questions: who holds
the bytes, where small files pile up, how many map tasks a folder would cost
and how much name-node memory the namespace takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.paths import (
    ancestor_folders,
    base_name,
    ceil_div,
    child_path,
    is_hidden_name,
    parent_folder,
    under_root,
)
from loomkit.sources.tables import read_table

# Name-node memory per file, folder or block, in bytes (a common rule of thumb).
NAMENODE_BYTES_PER_OBJECT = 150
# A file is split while the remainder exceeds this many block sizes.
SPLIT_SLOP = 1.1
# Compressed files that a text input cannot split.
UNSPLITTABLE_SUFFIXES = (".gz", ".snappy")
SMALL_FILE_LIMIT = 16 * 1024 * 1024


def fs_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fs_listing")


def _is_file() -> F.Column:
    return ~F.col("is_dir")


def _file_sum(col: F.Column) -> F.Column:
    return F.sum(F.when(_is_file(), col).otherwise(F.lit(0))).cast("bigint")


def block_count(length: F.Column, block_size: F.Column) -> F.Column:
    """ceil(length / block_size); 0 for an empty file."""
    return F.when(block_size > 0, ceil_div(length, block_size)).otherwise(
        F.when(length > 0, F.lit(1)).otherwise(F.lit(0))
    ).cast("bigint")


def split_count(name: F.Column, length: F.Column, block_size: F.Column) -> F.Column:
    """Input splits of one file under the block-size rule with 10% slack.

    Splitting subtracts one block while the remainder exceeds 1.1 blocks and
    adds a last split for what is left. The loop count has the closed form
    max(0, ceil((10 r - 11 s) / (10 s))), exact in integers.
    """
    unsplittable = F.lit(False)
    for suffix in UNSPLITTABLE_SUFFIXES:
        unsplittable = unsplittable | name.endswith(suffix)
    tenth_slop = int(round(SPLIT_SLOP * 10))
    loops = ceil_div(length * 10 - block_size * tenth_slop, block_size * 10)
    return (
        F.when((length <= 0) | unsplittable | (block_size <= 0), F.lit(1))
        .otherwise(F.greatest(loops, F.lit(0)) + 1)
        .cast("bigint")
    )


def storage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """owner, n_files, n_dirs, n_bytes, raw_bytes (length times replication)."""
    return fs_listing(spark, tables_dir).groupBy("owner").agg(
        F.sum(_is_file().cast("bigint")).alias("n_files"),
        F.sum(F.col("is_dir").cast("bigint")).alias("n_dirs"),
        _file_sum(F.col("length")).alias("n_bytes"),
        _file_sum(F.col("length") * F.col("replication")).alias("raw_bytes"),
    )


def small_files_by_folder(
    spark: SparkSession, tables_dir: str, limit: int = SMALL_FILE_LIMIT
) -> DataFrame:
    """folder, n_files, n_small, small_bytes, n_bytes over each folder's own files."""
    files = fs_listing(spark, tables_dir).filter(_is_file()).withColumn("folder", parent_folder("path"))
    small = F.col("length") < F.lit(limit)
    return files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(small.cast("bigint")).alias("n_small"),
        F.sum(F.when(small, F.col("length")).otherwise(F.lit(0))).cast("bigint").alias("small_bytes"),
        F.sum("length").cast("bigint").alias("n_bytes"),
    )


def namenode_memory_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """owner, n_files, n_dirs, n_blocks, est_bytes at a fixed cost per object."""
    agg = fs_listing(spark, tables_dir).groupBy("owner").agg(
        F.sum(_is_file().cast("bigint")).alias("n_files"),
        F.sum(F.col("is_dir").cast("bigint")).alias("n_dirs"),
        _file_sum(block_count(F.col("length"), F.col("block_size"))).alias("n_blocks"),
    )
    est = F.lit(NAMENODE_BYTES_PER_OBJECT) * (F.col("n_files") + F.col("n_dirs") + F.col("n_blocks"))
    return agg.withColumn("est_bytes", est.cast("bigint"))


def input_split_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """folder, n_files, n_bytes, n_splits for visible files, per direct folder."""
    files = (
        fs_listing(spark, tables_dir)
        .filter(_is_file())
        .withColumn("name", base_name("path"))
        .filter(~is_hidden_name("name"))
        .withColumn("folder", parent_folder("path"))
    )
    splits = split_count(F.col("name"), F.col("length"), F.col("block_size"))
    return files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("bigint").alias("n_bytes"),
        F.sum(splits).cast("bigint").alias("n_splits"),
    )


def directory_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """folder, depth, n_files, n_bytes below every ancestor folder of a file.

    Files are first totalled per direct folder, so the fan-out to ancestors
    runs over folders, not files.
    """
    files = fs_listing(spark, tables_dir).filter(_is_file())
    direct = files.groupBy(parent_folder("path").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes")
    )
    fanned = direct.select(F.explode(ancestor_folders("leaf")).alias("folder"), "n_files", "n_bytes")
    rolled = fanned.groupBy("folder").agg(
        F.sum("n_files").cast("bigint").alias("n_files"), F.sum("n_bytes").cast("bigint").alias("n_bytes")
    )
    slashes = F.length("folder") - F.length(F.regexp_replace("folder", "/", ""))
    depth = F.when(F.col("folder") == "/", F.lit(0)).otherwise(slashes).cast("int")
    return rolled.select("folder", depth.alias("depth"), "n_files", "n_bytes")


def file_listing_report(spark: SparkSession, tables_dir: str, root: str = "/") -> DataFrame:
    """Every file below ``root`` with its size, time, owner, permission and block count."""
    files = fs_listing(spark, tables_dir).filter(_is_file()).filter(under_root("path", root))
    return files.select(
        "path",
        base_name("path").alias("name"),
        "length",
        "modified",
        "owner",
        "grp",
        "permission",
        "replication",
        "block_size",
        block_count(F.col("length"), F.col("block_size")).alias("n_blocks"),
    )


def directory_children_summary(spark: SparkSession, tables_dir: str, root: str = "/user") -> DataFrame:
    """name, is_file, n_files, n_bytes for each direct child of ``root``."""
    prefix_len = 1 if root == "/" else len(root.rstrip("/")) + 1
    rows = fs_listing(spark, tables_dir).filter(under_root("path", root))
    rest = F.substring(F.col("path"), prefix_len + 1, 2147483647)
    named = rows.withColumn("name", F.substring_index(rest, "/", 1))
    is_self_file = (F.col("path") == child_path(root, F.col("name"))) & _is_file()
    return named.groupBy("name").agg(
        F.max(is_self_file).alias("is_file"),
        F.sum(_is_file().cast("bigint")).alias("n_files"),
        _file_sum(F.col("length")).alias("n_bytes"),
    )


#: Parts in which one folder's lengths are summed up, so that a huge folder is no single task.
MERGE_PARTS = 256


def small_file_merge_plan(
    spark: SparkSession, tables_dir: str, limit: int = SMALL_FILE_LIMIT, target: int = 128 * 1024 * 1024
) -> DataFrame:
    """path, folder, kind, length, merged_file: which small files to merge into which new file.

    Small files (below ``limit`` bytes) of one folder and kind (the name's last
    extension) are laid end to end, and a new file starts every ``target`` - ``limit``
    bytes. So none exceeds ``target``, and the numbers have no gaps. A small
    file without another of its folder and kind is left out, as are hidden ones.
    """
    if target < 2 * limit:
        raise ValueError("target must be at least twice limit")
    name = base_name("path")
    files = fs_listing(spark, tables_dir).filter(_is_file() & (F.col("length") < limit) & ~is_hidden_name(name))
    small = files.select(
        "path",
        parent_folder("path").alias("folder"),
        F.regexp_extract(name, r"\.[^.]*\z", 0).alias("kind"),
        F.col("length").cast("bigint").alias("length"),
        F.pmod(F.xxhash64("path"), F.lit(MERGE_PARTS)).alias("part"),
    )
    group, part = ["folder", "kind"], ["folder", "kind", "part"]
    parts = small.groupBy(*part).agg(F.sum("length").alias("size"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, F.sum("size").over(earlier).alias("before"), F.sum("n").over(whole).alias("n")).filter("n > 1")
    inside = Window.partitionBy(*part).orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))
    return small.withColumn("inside", F.sum("length").over(inside)).join(parts, part).select(
        "path", *group, "length", F.floor(start / F.lit(target - limit)).cast("bigint").alias("merged_file")
    )


def old_runs_cleanup_plan(spark: SparkSession, tables_dir: str, keep: int = 1) -> DataFrame:
    """path, dataset, n_files and freed_bytes of run folders that ``keep`` newer complete runs have replaced.

    A run is a folder named ``run-…``, complete once it holds ``_SUCCESS``. A
    file counts for every run above it, so each file is added up once per run, not per folder.
    """
    listing = fs_listing(spark, tables_dir)
    is_run = lambda path: base_name(path).startswith("run-")
    runs = listing.filter(F.col("is_dir") & is_run("path")).select("path", parent_folder("path").alias("dataset"), "modified")
    files = listing.filter(_is_file())
    done = files.filter(base_name("path") == "_SUCCESS").select(parent_folder("path").alias("path"))
    newest_first = Window.partitionBy("dataset").orderBy(F.col("modified").desc(), F.col("path").desc())
    replaced = runs.join(done, "path", "left_semi").withColumn("age", F.row_number().over(newest_first)).filter(F.col("age") > keep)
    direct = files.groupBy(parent_folder("path").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(F.col("length").cast("decimal(20,0)") * F.col("replication")).alias("freed_bytes")
    )
    above = direct.select(F.explode(F.filter(ancestor_folders("leaf"), is_run)).alias("path"), "n_files", "freed_bytes")
    held = above.groupBy("path").agg(F.sum("n_files").alias("n_files"), F.sum("freed_bytes").alias("freed_bytes"))
    return replaced.join(held, "path").select("path", "dataset", "n_files", F.col("freed_bytes").cast("decimal(38,0)").alias("freed_bytes"))
