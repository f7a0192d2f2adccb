"""Rows on a timeline per key: what came last, what was near, and what belongs together.

Timelines are long and keys are uneven, so no step needs all rows of a key in
one task. What holds up to a moment is found inside slices of time, and each
slice starts with what the slices before it add up to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.sinks.workspace import materialize

_SECOND = 1_000_000


def with_history(
    events: DataFrame, key: str, time: str, latest: Sequence[str] = (), sums: Sequence[str] = (), slice_seconds: int = 3600
) -> DataFrame:
    """``events`` without repeated rows, with values that hold for the row's key up to its time.

    ``time`` is in microseconds; rows at the same time count too. A column in
    ``latest`` becomes its greatest value so far, so it should start with its
    time, and one in ``sums`` its running sum. Both are null as long as there is
    no value. Rows of one key within a slice are in one task.
    """
    sliced = events.withColumn("_slice", F.floor(F.col(time) / (slice_seconds * _SECOND)))
    placed = materialize(sliced.repartition(key, "_slice").distinct())

    put = {c: F.max for c in latest} | {c: F.sum for c in sums}
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(key, "_slice").agg(*[f(c).alias(c) for c, f in put.items()])
    earlier = slices.select(key, "_slice", *[f(c).over(before).alias(f"_{c}") for c, f in put.items()])

    so_far = Window.partitionBy(key, "_slice").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumns({c: f(c).over(so_far) for c, f in put.items()}).join(earlier, [key, "_slice"], "left")
    added = {c: F.coalesce(F.col(c) + F.col(f"_{c}"), c, f"_{c}") for c in sums}
    return running.withColumns({c: F.coalesce(c, f"_{c}") for c in latest} | added).select(events.columns)


def last_at_or_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, right_id: str) -> DataFrame:
    """Each distinct row of ``left`` with the last row of ``right`` for its key that is not later.

    Adds ``right_time`` and ``right_id``, null if there is none. Of rows at one
    time the largest id is taken. Null keys and times match nothing.
    """
    found = F.struct(right_time, right_id)
    own = [c for c in left.columns if c != key]
    rows = left.select(key, F.unix_micros(left_time).alias("_at"), F.struct(*own).alias("_row"), F.lit(None).cast(right.select(found).schema[0].dataType).alias("_last"))
    lines = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    lines = lines.select(key, F.unix_micros(right_time).alias("_at"), F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), found.alias("_last"))
    placed = with_history(rows.unionByName(lines), key, "_at", latest=["_last"]).filter(F.col("_row").isNotNull())
    last = F.when(F.col("_at").isNotNull(), F.col("_last"))
    return placed.select(key, "_row.*", last[right_time].alias(right_time), last[right_id].alias(right_id))


def totals_around(left: DataFrame, right: DataFrame, key: str, left_id: str, left_time: str, right_time: str, reach: Column, sums: Sequence[str]) -> DataFrame:
    """Per ``left_id``, the sums over the rows of ``right`` for its key within ``reach`` before and after its time.

    Both ends are included. ``reach`` is in microseconds. A sum is the running
    sum at the end of the span less the one just before it, so no row of
    ``left`` meets single rows of ``right``, however many are near. Sums
    without rows are 0; null keys and times match nothing. Repeated rows count once.
    """
    at = F.unix_micros(left_time)
    types = {c: right.schema[c].dataType for c in sums}
    ends = F.explode(F.array(F.struct((at - reach - 1).alias("_at"), F.lit(False).alias("_end")), F.struct((at + reach).alias("_at"), F.lit(True).alias("_end"))))
    probes = left.select(key, left_id, ends.alias("_probe")).select(key, left_id, "_probe.*", *[F.lit(None).cast(t).alias(c) for c, t in types.items()])
    lines = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).withColumn("_at", F.unix_micros(right_time))
    placed = with_history(probes.unionByName(lines.drop(right_time), allowMissingColumns=True), key, "_at", sums=sums)
    by_end = lambda c, end: F.coalesce(F.max(F.when(F.col("_end") == end, F.when(F.col("_at").isNotNull(), F.col(c)))), F.lit(0))
    return placed.filter(F.col("_end").isNotNull()).groupBy(left_id).agg(*[(by_end(c, True) - by_end(c, False)).alias(c) for c in sums])


def sessions(rows: DataFrame, key: str, time: str, gap_micros: int, sums: Sequence[str]) -> DataFrame:
    """``rows`` in sessions per key: ``session_start``, ``session_end``, ``n_rows`` and the sums.

    A session ends where more than ``gap_micros`` pass without a row. Rows in
    one span of that length are never apart, so they are added up before the
    sessions are cut; a key then has at most one row per span. Rows without a
    time are left out.
    """
    spans = (
        rows.filter(F.col(time).isNotNull())
        .groupBy(key, F.floor(F.unix_micros(time) / gap_micros).alias("_span"))
        .agg(F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("n_rows"), *[F.sum(c).alias(c) for c in sums])
    )
    in_order = Window.partitionBy(key).orderBy("_span")
    apart = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order)) > gap_micros
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_session", F.sum("_new").over(in_order))
    merged = numbered.groupBy(key, "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("n_rows").alias("n_rows"), *[F.sum(c).alias(c) for c in sums]
    )
    return merged.drop("_session")
