"""Where jobs put the files they write when no output path is given.

Outputs and intermediate tables go below one shared folder that every
executor can reach: the session setting ``loomkit.output.dir`` when present,
otherwise the checkpoint folder named by ``spark.checkpoint.dir``. Each run
takes a fresh, uniquely named subfolder, so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loomkit.sinks.fs import exists

OUTPUT_DIR_CONF = "loomkit.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs; fails when the session names none."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir or loomkit.output.dir"
        )
    return checkpoint.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def new_dir(spark: SparkSession, path: str | None, label: str) -> str:
    """``path`` if nothing is there yet, else an error; a fresh folder when no path is given."""
    if path is None:
        return fresh_dir(spark, label)
    if exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the checkpoint folder and returns a plan that reads it.

    For an intermediate table that a job needs twice, such as per-key counts
    that give both a global total and the rows filtered by it: the source is
    scanned once, and the lineage stops at the written table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which ``DataFrame.checkpoint`` writes to."""
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()
