"""Jobs over friend lists (friend_lists): edges, pairs, suggestions and graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import graph
from loomkit.sinks.workspace import fresh_dir
from loomkit.sources.tables import read_table

STAR_PERSON = "u_star01"


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists").select("list_id", "line")


def friend_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the distinct directed edges and a quarantine of unparseable lines; returns the edges."""
    out_dir = out_dir or fresh_dir(spark, "friend-edges")
    lists = friend_lists(spark, tables_dir)
    graph.bad_lines(lists).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    graph.edges(lists).write.mode("errorifexists").parquet(f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/edges")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.edges(friend_lists(spark, tables_dir))


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.nodes(friend_lists(spark, tables_dir))


def mutual_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a, b (a < b) listing each other."""
    return graph.mutual_pairs(_edges(spark, tables_dir))


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a, b, common, n_common for pairs sharing a listed friend."""
    return graph.common_friends(_edges(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """person, rank, suggestion, shared."""
    return graph.suggestions(_edges(spark, tables_dir), k)


def friend_degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """person, out_degree, in_degree."""
    return graph.degrees(_edges(spark, tables_dir), _nodes(spark, tables_dir))


def friend_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """person, n_triangles."""
    return graph.triangles(_edges(spark, tables_dir), _nodes(spark, tables_dir))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """person, component, size."""
    return graph.connected_components(_edges(spark, tables_dir), _nodes(spark, tables_dir))


def friend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """person, rank (PageRank)."""
    return graph.pagerank(_edges(spark, tables_dir), _nodes(spark, tables_dir))


def friend_hops_from_star(spark: SparkSession, tables_dir: str, start: str = STAR_PERSON) -> DataFrame:
    """person, hops from ``start`` along listing steps."""
    return graph.hops_from(_edges(spark, tables_dir), start)
