"""Daily jobs that fold one day of new rows into a stored totals table.

Each job runs once per UTC day, in order. Rerunning a day changes nothing:
the day is recorded in the store's commit log, and where rows can arrive twice
the ids already merged are excluded as well.

``merge_*_day`` is the daily job. Replaying a whole table (``*_merge``)
gives the same store, commit by commit, from one pass: every pending day's
partial totals are computed in one aggregation keyed by day and written
once, one folder per day, and each day is then committed in order as that folder. The table is read twice (its days, then its rows) however many
days it spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import split_lines, split_tokens
from loomkit.functions.times import utc_day
from loomkit.operators import graph
from loomkit.operators import traffic as T
from loomkit.operators.words import word_count
from loomkit.sinks.store import TotalsStore
from loomkit.sinks.workspace import fresh_dir
from loomkit.sources import corpus
from loomkit.sources.tables import read_table

WORDS_FOLDER = "/corpus/words"
DAY = "_day"


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def on_day(ts: Column, day: dt.date) -> Column:
    """True for timestamps on the UTC day; a range filter that reaches the Parquet scan."""
    start, end = day_bounds(day)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def days_of(df: DataFrame, ts: str) -> list[dt.date]:
    """The UTC days present in a timestamp column, in order (one row per day)."""
    rows = df.select(utc_day(F.col(ts)).alias("d")).filter(F.col("d").isNotNull()).distinct().collect()
    return sorted(r["d"] for r in rows)


def pending_days(df: DataFrame, ts: str, store: TotalsStore) -> list[dt.date]:
    """The table's days not yet committed to the store, in order."""
    return [d for d in days_of(df, ts) if not store.has_batch(d.isoformat())]


def on_days(ts: Column, days: list[dt.date]) -> Column:
    """True for timestamps on the given UTC days; their range reaches the Parquet scan."""
    start, end = day_bounds(min(days))[0], day_bounds(max(days))[1]
    return (ts >= F.lit(start)) & (ts < F.lit(end)) & utc_day(ts).isin(days)


def merge_days(store: TotalsStore, partials: DataFrame, days: list[dt.date], seen: DataFrame | None = None) -> None:
    """Commits the partial totals of several days in order; rows carry their day in ``_day``."""
    store.merge_all(partials, DAY, [day.isoformat() for day in days], seen)


# --- traffic -------------------------------------------------------------------


def traffic_store(spark: SparkSession, root: str) -> TotalsStore:
    return TotalsStore(spark, root, ["phone"], {"up_flow": "sum", "down_flow": "sum"})


def merge_traffic_day(log: DataFrame, store: TotalsStore, day: dt.date) -> bool:
    """Adds the day's valid lines (by ingest time) to the per-phone totals."""
    if store.has_batch(day.isoformat()):
        return False
    rows = log.filter(on_day(F.col("ingest_time"), day))
    partial = T.traffic_totals(T.traffic_records(rows)).drop("sum_flow")
    return store.merge(day.isoformat(), partial)


def traffic_totals_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges every ingest day in order; returns phone, up_flow, down_flow, sum_flow."""
    store = traffic_store(spark, store_dir or fresh_dir(spark, "traffic-totals-store"))
    log = read_table(spark, tables_dir, "traffic_log")
    days = pending_days(log, "ingest_time", store)
    if days:
        dated = log.filter(on_days(F.col("ingest_time"), days)).withColumn(DAY, utc_day(F.col("ingest_time")))
        partials = T.traffic_totals(T.valid_traffic(dated), DAY, "phone").drop("sum_flow")
        merge_days(store, partials, days)
    return T.with_sum_flow(_current_or_empty(store, "phone string, up_flow bigint, down_flow bigint"))


# --- word counts ---------------------------------------------------------------


def word_store(spark: SparkSession, root: str) -> TotalsStore:
    return TotalsStore(spark, root, ["word"], {"n": "sum"})


def merge_words_day(files: DataFrame, store: TotalsStore, day: dt.date) -> bool:
    """Counts the words of files modified on the day and not merged before."""
    if store.has_batch(day.isoformat()):
        return False
    todays = files.filter(on_day(F.col("modified"), day))
    seen = store.seen_ids()
    if seen is not None:
        todays = todays.join(seen, "path", "left_anti")
    todays = todays.persist()
    try:
        partial = word_count(corpus.file_words(todays))
        return store.merge(day.isoformat(), partial, seen=todays.select("path"))
    finally:
        todays.unpersist()


def word_count_incremental(
    spark: SparkSession, tables_dir: str, folder: str = WORDS_FOLDER, store_dir: str | None = None
) -> DataFrame:
    """Merges each modification day's files in order; returns word, n."""
    store = word_store(spark, store_dir or fresh_dir(spark, "word-count-store"))
    files = corpus.folder_files(read_table(spark, tables_dir, "text_files"), folder)
    days = pending_days(files, "modified", store)
    if days:
        dated = files.filter(on_days(F.col("modified"), days)).withColumn(DAY, utc_day(F.col("modified")))
        # A file counts on the first day its path appears, as the daily runs
        # would count it. Each file is tokenized once where it is read; only
        # its per-word counts, never its bytes, meet the path's first day.
        keys = dated.select("path", DAY).filter(F.col(DAY).isNotNull())
        seen = store.seen_ids()
        if seen is not None:
            keys = keys.join(seen, "path", "left_anti")
        first = keys.groupBy("path").agg(F.min(DAY).alias(DAY)).filter(F.col(DAY).isin(days))
        lines = corpus.decoded(dated, "path", DAY).select(
            "path", DAY, F.explode(split_lines("text")).alias("line")
        )
        tokens = lines.select("path", DAY, F.explode(split_tokens("line")).alias("word"))
        per_file = tokens.groupBy("path", DAY, "word").agg(F.count(F.lit(1)).alias("n"))
        counted = per_file.join(first, ["path", DAY])
        merge_days(store, counted.groupBy(DAY, "word").agg(F.sum("n").alias("n")), days, seen=first)
    return _current_or_empty(store, "word string, n bigint")


# --- order totals --------------------------------------------------------------


def order_store(spark: SparkSession, root: str) -> TotalsStore:
    return TotalsStore(
        spark,
        root,
        ["order_id"],
        {"n_lines": "sum", "quantity": "sum", "amount": "sum", "last_entered": "max"},
    )


def merge_orders_day(lines: DataFrame, store: TotalsStore, day: dt.date) -> bool:
    """Adds the day's order lines, each line_id once and never again."""
    if store.has_batch(day.isoformat()):
        return False
    todays = lines.filter(on_day(F.col("entered_at"), day)).distinct()
    seen = store.seen_ids()
    if seen is not None:
        todays = todays.join(seen, "line_id", "left_anti")
    todays = todays.persist()
    try:
        return store.merge(day.isoformat(), _order_partials(todays), seen=todays.select("line_id"))
    finally:
        todays.unpersist()


def _order_partials(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(20,1)").alias("amount"),
        F.max("entered_at").alias("last_entered"),
    )


def order_totals_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges every entry day in order; returns order_id, n_lines, quantity, amount, last_entered."""
    store = order_store(spark, store_dir or fresh_dir(spark, "order-totals-store"))
    lines = read_table(spark, tables_dir, "order_lines")
    days = pending_days(lines, "entered_at", store)
    if days:
        # A line counts on the first day it appears, as the daily runs would
        # count it: on later days its id is already recorded.
        dated = lines.filter(on_days(F.col("entered_at"), days)).distinct()
        dated = dated.withColumn(DAY, utc_day(F.col("entered_at")))
        seen = store.seen_ids()
        if seen is not None:
            dated = dated.join(seen, "line_id", "left_anti")
        first = dated.groupBy("line_id").agg(F.min(DAY).alias("_first"))
        counted = (
            dated.join(first, "line_id")
            .filter(F.col(DAY) == F.col("_first"))
            .filter(F.col(DAY).isin(days))
        )
        merge_days(store, _order_partials(counted, DAY), days, seen=counted.select("line_id", DAY))
    return _current_or_empty(
        store,
        "order_id string, n_lines bigint, quantity bigint, amount decimal(20,1), last_entered timestamp",
    )


# --- friend edges --------------------------------------------------------------


def edge_store(spark: SparkSession, root: str) -> TotalsStore:
    return TotalsStore(spark, root, ["person", "friend"], {})


def friend_lists_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stores the edges of ``friend_lists``, then adds each day's new ones; returns person, friend.

    Lines that cannot be parsed are recorded with the batch they came in
    (``seen_ids`` of the store: source, id, line), so a rerun adds none twice.
    """
    store = edge_store(spark, store_dir or fresh_dir(spark, "friend-edge-store"))
    if not store.has_batch("first lists"):
        lists = read_table(spark, tables_dir, "friend_lists").select("list_id", "line")
        bad = graph.bad_lines(lists).select(F.lit("friend_lists").alias("source"), F.col("list_id").alias("id"), "line")
        store.merge("first lists", graph.edges(lists), seen=bad)
    updates = read_table(spark, tables_dir, "friend_list_updates")
    days = pending_days(updates, "received_at", store)
    if days:
        dated = updates.filter(on_days(F.col("received_at"), days)).select(
            F.col("update_id").alias("list_id"), "line", utc_day(F.col("received_at")).alias(DAY)
        )
        parsed = graph.parse_lists(dated, DAY)
        listed = parsed.filter("status = 'ok'").select(DAY, "person", F.explode("friends").alias("friend"))
        first = listed.filter("person <> friend").groupBy("person", "friend").agg(F.min(DAY).alias(DAY))
        new = first.join(store.current(), ["person", "friend"], "left_anti")
        bad = parsed.filter("status = 'bad'").select(
            F.lit("friend_list_updates").alias("source"), F.col("list_id").alias("id"), "line", DAY
        )
        merge_days(store, new, days, seen=bad.distinct())
    return store.current()


def _current_or_empty(store: TotalsStore, schema: str) -> DataFrame:
    current = store.current()
    if current is None:
        return store.spark.createDataFrame([], schema)
    return current
