"""Gateway traffic lines: parsing by position, validation, quarantine and totals.

A line is ``id TAB phone TAB ip TAB [domain] TAB up TAB down TAB status``. A
missing domain is written as two empty fields, so lines have seven or eight
fields; the measures are therefore taken by position from the end. Trailing
empty fields are dropped before counting, so an empty status shifts the
measures left, as a split that drops trailing empties would.

A line is valid when at least three fields remain and the third-last and
second-last fields are plain signed decimals that fit 64 bits. Everything is a
built-in expression: no row is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.numbers import strict_long

NULL_LINE = "null_line"
TOO_FEW_FIELDS = "too_few_fields"
BAD_UP = "bad_up"
BAD_DOWN = "bad_down"

FLOW_COLUMNS = ("up_flow", "down_flow", "sum_flow")


def line_fields(line: Column) -> Column:
    """TAB-separated fields with trailing empty fields dropped."""
    kept = F.regexp_replace(line, r"\t+\z", "")
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, "\t", -1))


def is_valid_line(line: Column) -> Column:
    """Whether a line can be parsed, for jobs that need no field of it; false for a null line."""
    fields = line_fields(line)
    measures = [strict_long(F.try_element_at(fields, F.lit(i))) for i in (-3, -2)]
    return F.coalesce((F.size(fields) >= 3) & measures[0].isNotNull() & measures[1].isNotNull(), F.lit(False))


def with_traffic_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds phone, up_flow, down_flow, ip, domain, status and reason.

    ``reason`` is null for a valid line and otherwise names the first failed
    check: null_line, too_few_fields, bad_up or bad_down. Columns that a later
    step does not use are pruned by the optimizer.
    """
    line = F.col(line_col)
    original = df.columns
    # Split once, then derive every field from the array. The split sits in a
    # one-row generator so that a later filter on the parsed columns is not
    # pushed below it and does not redo the split.
    split = df.select("*", F.explode(F.array(line_fields(line))).alias("_fields"))
    fields = F.col("_fields")
    n = F.size(fields)
    parsed = split.select(
        *original,
        n.alias("_n"),
        F.try_element_at(fields, F.lit(2)).alias("phone"),
        strict_long(F.try_element_at(fields, F.lit(-3))).alias("up_flow"),
        strict_long(F.try_element_at(fields, F.lit(-2))).alias("down_flow"),
        F.when(n >= 7, F.try_element_at(fields, F.lit(3))).otherwise(F.lit("")).alias("ip"),
        F.when(n >= 7, F.try_element_at(fields, F.lit(4))).otherwise(F.lit("")).alias("domain"),
        F.try_element_at(fields, F.lit(-1)).alias("status"),
    )
    reason = (
        F.when(F.col(line_col).isNull(), F.lit(NULL_LINE))
        .when(F.col("_n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("up_flow").isNull(), F.lit(BAD_UP))
        .when(F.col("down_flow").isNull(), F.lit(BAD_DOWN))
    )
    return parsed.select(
        *original, "phone", "up_flow", "down_flow", "ip", "domain", "status", reason.alias("reason")
    )


def valid_traffic(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines with their parsed columns and a per-line sum_flow."""
    parsed = with_traffic_fields(df, line_col)
    return parsed.filter(F.col("reason").isNull()).withColumn(
        "sum_flow", F.col("up_flow") + F.col("down_flow")
    )


def traffic_records(log: DataFrame) -> DataFrame:
    """One row per valid log row: log_id, phone, up_flow, down_flow, sum_flow."""
    return valid_traffic(log).select("log_id", "phone", "up_flow", "down_flow", "sum_flow")


def traffic_quarantine(log: DataFrame, *keep: str) -> DataFrame:
    """Rows that fail parsing, with the first reason: log_id, kept columns, line, reason."""
    cols = ["log_id", *keep, "line"]
    return with_traffic_fields(log).filter(F.col("reason").isNotNull()).select(*cols, "reason")


def flow_sums(*extra: Column) -> list[Column]:
    """Aggregates of up and down bytes, with any extra aggregates first."""
    return [
        *extra,
        F.sum("up_flow").cast("bigint").alias("up_flow"),
        F.sum("down_flow").cast("bigint").alias("down_flow"),
    ]


def with_sum_flow(df: DataFrame) -> DataFrame:
    """sum_flow = up_flow + down_flow, recomputed from the two sums."""
    return df.withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def traffic_totals(records: DataFrame, *keys: str) -> DataFrame:
    """Per key (default phone): summed up_flow and down_flow, and sum_flow.

    The partial aggregation before the shuffle makes a hot phone cost one row
    per map task, not one per line.
    """
    keys = keys or ("phone",)
    agg = records.groupBy(*keys).agg(*flow_sums())
    return with_sum_flow(agg)


def traffic_summary(records: DataFrame, *keys: str) -> DataFrame:
    """Per key: n_lines, up_flow, down_flow and sum_flow."""
    agg = records.groupBy(*keys).agg(*flow_sums(F.count(F.lit(1)).alias("n_lines")))
    return with_sum_flow(agg)
