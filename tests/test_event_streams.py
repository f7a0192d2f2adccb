"""Streams that match two feeds and that report silence, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows
from loomkit.streaming.visits import start_visit_matches

START = dt.datetime(2026, 3, 1)


def _after(days: float = 0, seconds: float = 0) -> dt.datetime:
    return START + dt.timedelta(days=days, seconds=seconds)


def test_a_busy_host_is_matched_in_time(spark, scratch):
    """One host with 20,000 visits and 50,000 gateway lines in a day, 1,000,000,000 pairs of which few are near."""
    visits, log, out, state = (str(scratch / x) for x in ("visits", "log", "out", "state"))
    at = lambda seconds: F.timestamp_seconds(F.lit(1_772_323_200) + seconds)
    shown = spark.range(20_000).select(F.col("id").alias("visit_id"), at(F.col("id") * 4).alias("visited_at"), F.lit("a.test/x").alias("url"))
    line = F.lit("1\tp\t10.0.0.1\ta.test\t5\t6\t200").alias("line")
    event = at(F.col("id") * 2)
    logged = spark.range(50_000).select(F.col("id").alias("log_id"), F.lit("gw").alias("source_file"), event.alias("event_time"), event.alias("ingest_time"), line)
    shown.coalesce(1).write.parquet(visits)
    logged.coalesce(1).write.parquet(log)
    query = start_visit_matches(spark, visits, log, out, state, within="10 seconds")
    try:
        assert query.awaitTermination(45)
    finally:
        query.stop()
    # Six lines each, both ends of the ten seconds included.
    near = spark.read.parquet(out)
    assert near.count() == near.distinct().count() == 20_000 * 6
    assert near.filter("log_id - 2 * visit_id not between 0 and 5").count() == 0
