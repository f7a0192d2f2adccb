"""Jobs that follow phones through the gateway log: sessions, weekly activity and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.times import utc_day
from loomkit.operators import traffic as T
from loomkit.operators.sketches import distinct_in_days, store_daily_sketches
from loomkit.operators.timeline import sessions
from loomkit.sinks.workspace import new_dir
from loomkit.sources.tables import read_table


def timed_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid gateway rows that have an event time, with its UTC day."""
    log = read_table(spark, tables_dir, "traffic_log").filter("event_time is not null")
    return T.valid_traffic(log).withColumn("day", utc_day(F.col("event_time")))


def phone_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """phone, session_start, session_end, n_lines, up_flow and down_flow; a session ends after ``gap_minutes`` without a line."""
    flows = timed_traffic(spark, tables_dir).select("phone", "event_time", *[F.col(c).cast("decimal(20,0)").alias(c) for c in ("up_flow", "down_flow")])
    found = sessions(flows, "phone", "event_time", round(gap_minutes * 60_000_000), ["up_flow", "down_flow"])
    return found.select(
        "phone", "session_start", "session_end", F.col("n_rows").alias("n_lines"), *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("up_flow", "down_flow")]
    )


def active_phones_trailing(spark: SparkSession, tables_dir: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Per day, the estimated number of phones active in the ``days`` days up to it, from one stored sketch a day."""
    out_dir = new_dir(spark, out_dir, "phone-sketches")
    store_daily_sketches(timed_traffic(spark, tables_dir), "day", "phone", out_dir)
    return distinct_in_days(spark, out_dir, "day", days).withColumnRenamed("n_est", "n_phones_est")


def phone_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """first_day, days_later and n_phones: phones by their first day that were active so many days after it."""
    # A phone has no more entries than there are days.
    active = timed_traffic(spark, tables_dir).groupBy("phone").agg(F.collect_set("day").alias("days"))
    each = active.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return each.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("n_phones"))
