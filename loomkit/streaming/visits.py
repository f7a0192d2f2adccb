"""Matching URL visits with the gateway lines that follow them, while both arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomkit.plans.visits import lines_with_host, visits_with_host
from loomkit.streaming.common import TRAFFIC_SCHEMA, URL_VISITS_SCHEMA, arriving_files, start


def start_visit_matches(
    spark: SparkSession,
    visits_dir: str,
    log_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    within: str = "1 minute",
    lateness: str = "4 days",
    until_caught_up: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends (visit_id, log_id) for each gateway line to a visit's host from the visit until ``within`` later.

    Visits come in order, gateway lines up to ``lateness`` after their event
    time; lines that come later, or before their own event time, take no part.
    Each side waits for the other only as long as a match can still come: both
    watermarks and the time condition clear the join's state. Both sides meet by
    host and stretch of time, ``within`` long, so a line is compared with the
    visits around it and not with all visits to its host. A repeated row is
    dropped while its first copy is remembered, and the output table takes each
    micro-batch once, so restarts add no pair and lose none.
    """
    visits = visits_with_host(arriving_files(spark, visits_dir, URL_VISITS_SCHEMA, max_files_per_trigger)).filter("host is not null")
    visits = visits.withWatermark("visited_at", "1 minute").dropDuplicatesWithinWatermark(["visit_id"])
    in_time = F.col("ingest_time").between(F.col("event_time"), F.col("event_time") + F.expr(f"interval {lateness}"))
    lines = lines_with_host(arriving_files(spark, log_dir, TRAFFIC_SCHEMA, max_files_per_trigger).filter(in_time)).filter("host is not null")
    # A minute more, as the watermark itself counts as late.
    lines = lines.select("log_id", "event_time", F.col("host").alias("line_host")).withWatermark("event_time", f"{lateness} 1 minute")
    lines = lines.dropDuplicatesWithinWatermark(["log_id"])
    stretch = f"div greatest(unix_micros(timestamp_micros(0) + interval {within}), 1)"
    reached = f"explode(sequence(unix_micros(visited_at) {stretch}, unix_micros(visited_at + interval {within}) {stretch}))"
    visits = visits.select("visit_id", "visited_at", "host", F.expr(reached).alias("stretch"))
    lines = lines.withColumn("line_stretch", F.expr(f"unix_micros(event_time) {stretch}"))
    follows = F.expr(f"host = line_host and stretch = line_stretch and event_time >= visited_at and event_time <= visited_at + interval {within}")
    pairs = visits.join(lines, follows).select("visit_id", "log_id")
    writer = pairs.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return start(writer, checkpoint_dir, until_caught_up)
