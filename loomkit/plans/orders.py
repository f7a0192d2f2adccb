"""Jobs over order lines and the product list.

Order lines may be delivered twice (identical rows sharing a line_id) and may
name products that are missing from the list; product ids are exact text, so
'7' and '000007' are different products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.relational import best_per_group, lookup_join, pairs_within, partner_counts, tasks_for_pairs, top_per_group
from loomkit.sinks.workspace import fresh_dir, materialize
from loomkit.sources.tables import read_table

#: Products of one order that are paired with as many others under one key.
PRODUCTS_PER_BLOCK = 1_000
LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "amount", "entered_at"]


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per line_id, with line_id and the given columns (default: all).

    Rows sharing a line_id are identical copies, so a distinct over the
    chosen columns (line_id among them) is one row per line. A distinct is a
    hash aggregation, cheaper than keeping the first row per id, and only
    the chosen columns are read and shuffled.
    """
    if columns:
        lines = lines.select("line_id", *[c for c in columns if c != "line_id"])
    return lines.distinct()


def _named_lines(spark: SparkSession, tables_dir: str, map_side: bool) -> DataFrame:
    lines = order_lines(spark, tables_dir).select("line_id", "order_id", "product_id", "quantity")
    names = products(spark, tables_dir).select("product_id", "name")
    joined = lookup_join(lines, names, "product_id", map_side=map_side)
    return joined.select("line_id", "order_id", "product_id", "quantity", "name")


def order_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with product names; the optimizer picks the join strategy."""
    return _named_lines(spark, tables_dir, map_side=False)


def order_product_names_map_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same join with the measured product list broadcast to every task."""
    return _named_lines(spark, tables_dir, map_side=True)


def _top_line_key() -> F.Column:
    """Sort key: largest amount first, then smallest product id, null product last."""
    return F.struct(
        (-F.col("amount")).alias("neg_amount"),
        F.col("product_id").isNull().alias("no_product"),
        F.col("product_id").alias("product_id"),
    )


def top_amount_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id, product_id, amount of each order's top line."""
    lines = order_lines(spark, tables_dir).filter(F.col("amount").isNotNull())
    return best_per_group(lines, ["order_id"], _top_line_key(), ["product_id", "amount"])


def top_lines_per_order(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """order_id, rank, line_id, product_id, amount for each order's k dearest lines."""
    lines = order_lines(spark, tables_dir).filter(F.col("amount").isNotNull())
    order = [F.col("amount").desc(), F.col("product_id").asc_nulls_last(), F.col("line_id").asc()]
    ranked = top_per_group(
        lines.select("order_id", "line_id", "product_id", "amount"), ["order_id"], order, k, dense=True
    )
    return ranked.select(
        "order_id", F.col("rank").cast("int").alias("rank"), "line_id", "product_id", "amount"
    ).distinct()


def top_product_name_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id, product_id, amount and the product's smallest non-null name."""
    top = top_amount_per_order(spark, tables_dir)
    names = products(spark, tables_dir).groupBy("product_id").agg(F.min("name").alias("name"))
    return top.join(names, "product_id", "left").select("order_id", "product_id", "amount", "name")


def order_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """product_id, n_lines, n_orders, quantity, amount, known."""
    lines = distinct_lines(
        order_lines(spark, tables_dir), "order_id", "product_id", "quantity", "amount"
    ).filter(F.col("product_id").isNotNull())
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").alias("amount"),
    )
    known = products(spark, tables_dir).select("product_id").distinct().withColumn("known", F.lit(True))
    return agg.join(known, "product_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, order_id, product_id, reason for lines with a null or unknown product."""
    lines = distinct_lines(order_lines(spark, tables_dir), "order_id", "product_id")
    missing = lines.filter(F.col("product_id").isNull()).withColumn("reason", F.lit("null_product"))
    ids = products(spark, tables_dir).select("product_id")
    unknown = (
        lines.filter(F.col("product_id").isNotNull())
        .join(ids, "product_id", "left_anti")
        .select("line_id", "order_id", "product_id")
        .withColumn("reason", F.lit("unknown_product"))
    )
    return missing.unionByName(unknown)


def orphan_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the orphan lines to a quarantine table and returns it."""
    out_dir = out_dir or fresh_dir(spark, "orphan-lines")
    orphan_lines(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def order_lines_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the order lines with each line_id once and returns them."""
    out_dir = out_dir or fresh_dir(spark, "order-lines-dedup")
    distinct_lines(order_lines(spark, tables_dir)).select(*LINE_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir)


def product_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """product_id, n_rows, names, has_null_name for ids listed more than once."""
    agg = products(spark, tables_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("name")).alias("names"),
        F.max(F.col("name").isNull()).alias("has_null_name"),
    )
    return agg.filter(F.col("n_rows") > 1)


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """product_id, rank, partner_id, n_orders: the k products most often in the same orders.

    Pairs are counted once per order and combined in each task before they are
    shuffled, so a product that is in most orders costs one row per partner and task.
    """
    lines = order_lines(spark, tables_dir).filter(F.col("product_id").isNotNull())
    contents = materialize(lines.select("order_id", "product_id").distinct())
    pairs = pairs_within(contents, "order_id", "product_id", PRODUCTS_PER_BLOCK)
    both = partner_counts(pairs, "product_id", "partner_id", "n_orders")
    best = top_per_group(both, ["product_id"], [F.col("n_orders").desc(), F.col("partner_id").asc()], k)
    with tasks_for_pairs(contents, "order_id"):
        return materialize(best.select("product_id", F.col("rank").cast("int").alias("rank"), "partner_id", "n_orders"))
