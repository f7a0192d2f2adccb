"""Streaming URL routing into one folder per route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomkit.operators.routing import URL_ROUTE_DEFAULT, URL_ROUTE_RULES
from loomkit.plans.urls import ROUTED_SCHEMA, routed_urls
from loomkit.streaming.common import URL_VISITS_SCHEMA, arriving_files, start


def start_url_routes(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    rules: Sequence[tuple[str, str]] = URL_ROUTE_RULES,
    default: str = URL_ROUTE_DEFAULT,
    until_caught_up: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends each visit (visit_id, url) to its route's folder (route=NAME), exactly once."""
    visits = arriving_files(spark, source_dir, URL_VISITS_SCHEMA, max_files_per_trigger)
    writer = (
        routed_urls(visits, rules, default)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .partitionBy("route")
        .outputMode("append")
    )
    return start(writer, checkpoint_dir, until_caught_up)


def routed_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """visit_id, url, route committed so far (read through the sink's commit log)."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(out_dir)
