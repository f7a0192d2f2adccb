"""Jobs that put URL visits beside gateway traffic to the same host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.urls import url_host
from loomkit.operators import traffic as T
from loomkit.operators.routing import longest_ending
from loomkit.operators.timeline import last_at_or_before, totals_around
from loomkit.sources.tables import read_table


def _named(host):
    return F.when(host != "", host)


def visits_with_host(visits: DataFrame) -> DataFrame:
    """visit_id, visited_at and host, which is null where the url has none."""
    return visits.select("visit_id", "visited_at", _named(url_host(F.col("url"))).alias("host"))


def lines_with_host(log: DataFrame) -> DataFrame:
    """All gateway rows with their parsed columns and host, the lower-cased domain or null."""
    return T.with_traffic_fields(log).withColumn("host", _named(F.lower("domain")))


def visit_last_gateway_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """visit_id, visited_at, and log_id and event_time of the last gateway line to the same host at or before the visit."""
    visits = visits_with_host(read_table(spark, tables_dir, "url_visits"))
    lines = lines_with_host(read_table(spark, tables_dir, "traffic_log")).select("host", "log_id", "event_time")
    return last_at_or_before(visits, lines, "host", "visited_at", "event_time", "log_id").select("visit_id", "visited_at", "log_id", "event_time")


def visit_traffic_nearby(spark: SparkSession, tables_dir: str, reach_minutes: float = 5) -> DataFrame:
    """visit_id, n_lines and sum_flow of the gateway traffic to the same host within ``reach_minutes`` of the visit."""
    visits = visits_with_host(read_table(spark, tables_dir, "url_visits"))
    log = read_table(spark, tables_dir, "traffic_log")
    flow = F.col("up_flow").cast("decimal(20,0)") + F.col("down_flow")
    lines = lines_with_host(log).filter("reason is null").select("host", "log_id", "event_time", F.lit(1).cast("long").alias("n_lines"), flow.alias("sum_flow"))
    near = totals_around(visits, lines, "host", "visit_id", "visited_at", "event_time", F.lit(round(reach_minutes * 60_000_000)), ["n_lines", "sum_flow"])
    return near.withColumn("sum_flow", F.col("sum_flow").cast("decimal(38,0)"))


def traffic_by_known_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """site, n_lines and sum_flow, each gateway line counted under the longest visited host that its domain belongs to.

    Lines without such a host are counted under a null site.
    """
    sites = visits_with_host(read_table(spark, tables_dir, "url_visits")).filter("host is not null").select("host").distinct()
    valid = lines_with_host(read_table(spark, tables_dir, "traffic_log")).filter("reason is null")
    flow = F.col("up_flow").cast("decimal(20,0)") + F.col("down_flow")
    totals = valid.groupBy("host").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(flow).alias("sum_flow"))
    placed = longest_ending(totals, "host", sites, "host", "site")
    return placed.groupBy("site").agg(F.sum("n_lines").alias("n_lines"), F.sum("sum_flow").cast("decimal(38,0)").alias("sum_flow"))
