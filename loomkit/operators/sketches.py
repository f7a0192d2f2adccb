"""Stored summaries of distinct values, small enough to keep for ever.

A day's values go into one HyperLogLog sketch of bounded size. Sketches of any
days can be merged later without the rows they came from, and a value that is in
several of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2**14 registers: estimates are within 5 % of the exact number (six standard errors), in 16 KiB a day.
_LOG_REGISTERS = 14


def store_daily_sketches(rows: DataFrame, day: str, value: str, path: str) -> None:
    """Appends one sketch of the distinct values for each day in ``rows`` to the table at ``path``.

    Rows that come late can be added later: a day may have several sketches.
    """
    hashed = F.xxhash64(value)
    rows.groupBy(day).agg(F.hll_sketch_agg(hashed, _LOG_REGISTERS).alias("sketch")).write.mode("append").parquet(path)


def distinct_in_days(spark: SparkSession, path: str, day: str, days: int) -> DataFrame:
    """For each stored day, the estimated number of distinct values in the ``days`` days that end with it."""
    stored = spark.read.parquet(path)
    covered = stored.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), day, "sketch")
    merged = covered.groupBy(F.date_add(day, F.col("later")).alias(day)).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.join(stored.select(day).distinct(), day, "left_semi").select(day, F.hll_sketch_estimate("sketch").alias("n_est"))
