"""Loading raw feeds into tables, with counts of what went where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import traffic as T
from loomkit.sinks.fs import exists
from loomkit.sinks.workspace import new_dir
from loomkit.sources.tables import read_table

LOADED, REJECTED = "loaded", "rejected"


def load_feed(feed: DataFrame, rejected: Column, out_dir: str) -> dict[str, int]:
    """Writes each row once, to the table ``loaded`` or ``rejected`` below ``out_dir``; returns counts of the load.

    Rows with an equal first column are copies of each other. The counts are
    observed in the write itself, so nothing is read twice. They sit behind the
    last shuffle, where Spark counts a repeated task once, so a lost executor
    does not change them. A table that exists already is an error.
    """
    spark, columns = feed.sparkSession, feed.columns
    out_dir = new_dir(spark, out_dir, "feed")
    once = feed.groupBy(F.col(columns[0]).alias("_id")).agg(F.first(F.struct(*columns)).alias("row"), F.count(F.lit(1)).alias("_copies"))
    kind = F.when(F.coalesce(rejected, F.lit(True)), F.lit(REJECTED)).otherwise(F.lit(LOADED)).alias("table")
    placed = once.select("row.*", "_copies").select(*columns, "_copies", kind)
    seen = Observation()
    counts = {"n_read": F.sum("_copies"), "n_kept": F.count(F.lit(1)), "n_rejected": F.count_if(F.col("table") == REJECTED)}
    observed = placed.observe(seen, *[c.alias(name) for name, c in counts.items()])
    observed.drop("_copies").write.partitionBy("table").parquet(out_dir)
    for table in (LOADED, REJECTED):
        if not exists(spark, f"{out_dir}/table={table}"):
            feed.limit(0).write.parquet(f"{out_dir}/table={table}")
    n_read, n_kept, n_rejected = (seen.get.get(name) or 0 for name in counts)
    return {"n_read": n_read, "n_copies": n_read - n_kept, "n_rejected": n_rejected, "n_loaded": n_kept - n_rejected}


def feeds_load_with_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the four daily feeds; per feed the numbers of rows read, dropped as copies, rejected and loaded.

    A gateway line is rejected if it cannot be parsed, a visit without a url, an
    order line without a product, and a friend list without a person.
    """
    out_dir = new_dir(spark, out_dir, "feeds")
    person = F.regexp_extract("line", "^([^:]*):", 1)
    rules = {
        "traffic_log": ~T.is_valid_line(F.col("line")),
        "url_visits": F.col("url").isNull(),
        "order_lines": F.col("product_id").isNull(),
        "friend_list_updates": F.trim(person) == "",
    }
    counts = [(feed, load_feed(read_table(spark, tables_dir, feed), rejected, f"{out_dir}/{feed}")) for feed, rejected in rules.items()]
    return spark.createDataFrame(
        [(feed, *n.values()) for feed, n in counts], "feed string, n_read long, n_copies long, n_rejected long, n_loaded long"
    )
