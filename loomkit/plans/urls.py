"""Jobs over the URL visit log (url_visits)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.urls import trim_blanks, url_host
from loomkit.operators.routing import URL_ROUTE_DEFAULT, URL_ROUTE_RULES, route_by_content
from loomkit.sinks.workspace import fresh_dir
from loomkit.sources.tables import read_table


def url_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_visits")


def routed_urls(
    visits: DataFrame,
    rules: Sequence[tuple[str, str]] = URL_ROUTE_RULES,
    default: str = URL_ROUTE_DEFAULT,
) -> DataFrame:
    """visit_id, url, route for every visit row."""
    return route_by_content(visits.select("visit_id", "url"), "url", rules, default)


#: Route folders are read with this schema, so that a route named 007 stays text.
ROUTED_SCHEMA = "visit_id long, url string, route string"


def write_routes(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per route (route=NAME) holding that route's (visit_id, url) rows."""
    routed.write.mode(mode).partitionBy("route").parquet(path)


def route_urls_to_folders(
    spark: SparkSession,
    tables_dir: str,
    rules: Sequence[tuple[str, str]] = URL_ROUTE_RULES,
    default: str = URL_ROUTE_DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """Writes each route's URLs to its folder; returns visit_id, url, route read back."""
    out_dir = out_dir or fresh_dir(spark, "url-routes")
    write_routes(routed_urls(url_visits(spark, tables_dir), rules, default), out_dir)
    return spark.read.schema(ROUTED_SCHEMA).parquet(out_dir)


def url_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """host, n_visits, n_urls (distinct trimmed urls) per lower-cased host."""
    visits = (
        url_visits(spark, tables_dir).select("visit_id", "url").distinct().filter(F.col("url").isNotNull())
    )
    hosts = visits.select(url_host(F.col("url")).alias("host"), trim_blanks(F.col("url")).alias("url"))
    return hosts.filter(F.col("host") != "").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_distinct("url").alias("n_urls")
    )
