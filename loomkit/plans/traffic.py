"""Jobs over the gateway traffic log (traffic_log).

All jobs share one parser (:mod:`loomkit.operators.traffic`): valid lines feed
the totals, invalid ones are set aside with their first failing check. Every
valid row counts, redelivered copies included, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.times import utc_day, utc_hour, whole_seconds
from loomkit.operators import traffic as T
from loomkit.operators.relational import with_overall_rank
from loomkit.operators.routing import PHONE_PREFIX_RULES, with_prefix_bucket
from loomkit.sinks.files import (
    part_number,
    read_lines_with_position,
    read_tsv,
    split_tsv_from_end,
    write_bucket_files,
    write_tsv_file,
)
from loomkit.sinks.workspace import fresh_dir, materialize, new_dir
from loomkit.sources.tables import read_table

N_PREFIX_FILES = len(PHONE_PREFIX_RULES) + 1
TOTALS_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]
TOTALS_TYPES = ["string", "bigint", "bigint", "bigint"]


def traffic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_log")


def traffic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id, phone, up_flow, down_flow, sum_flow per valid row."""
    return T.traffic_records(traffic_log(spark, tables_dir))


def phone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """phone, up_flow, down_flow, sum_flow over all valid rows."""
    return T.traffic_totals(traffic_records(spark, tables_dir))


def write_quarantine(log: DataFrame, path: str) -> None:
    """Writes the rows that fail parsing (log_id, source_file, line, reason) as a table."""
    T.traffic_quarantine(log, "source_file").write.mode("errorifexists").parquet(path)


def traffic_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns every unparseable row with its first failing check."""
    out_dir = out_dir or fresh_dir(spark, "traffic-quarantine")
    write_quarantine(traffic_log(spark, tables_dir), out_dir)
    return spark.read.parquet(out_dir)


def traffic_totals_one_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-phone totals as one TSV file ordered by phone; bad lines go to a quarantine table."""
    out_dir = new_dir(spark, out_dir, "traffic-totals")
    log = traffic_log(spark, tables_dir)
    write_quarantine(log, f"{out_dir}/quarantine")
    totals = T.traffic_totals(T.traffic_records(log))
    write_tsv_file(totals, f"{out_dir}/totals", ["phone"], TOTALS_COLUMNS)
    return read_tsv(spark, f"{out_dir}/totals", TOTALS_COLUMNS, TOTALS_TYPES)


def write_prefix_files(log: DataFrame, path: str) -> None:
    """Per-phone totals as five TSV files, file i holding prefix bucket i, each ordered by phone."""
    totals = with_prefix_bucket(T.traffic_totals(T.traffic_records(log)))
    write_bucket_files(totals, path, "bucket", N_PREFIX_FILES, ["phone"], TOTALS_COLUMNS)


def traffic_totals_prefix_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the five prefix files and the quarantine; returns the files read back with their number."""
    out_dir = new_dir(spark, out_dir, "traffic-prefix")
    log = traffic_log(spark, tables_dir)
    write_quarantine(log, f"{out_dir}/quarantine")
    write_prefix_files(log, f"{out_dir}/totals")
    back = read_tsv(spark, f"{out_dir}/totals", TOTALS_COLUMNS, TOTALS_TYPES)
    return back.withColumn("bucket", part_number(F.col("_metadata.file_name")))


def bucket_file_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the five prefix files, then reports each phone's file and line number in it."""
    out_dir = out_dir or fresh_dir(spark, "traffic-layout")
    write_prefix_files(traffic_log(spark, tables_dir), out_dir)
    lines = read_lines_with_position(spark, out_dir)
    return lines.select(
        part_number(F.col("file_name")).alias("bucket"),
        F.substring_index(F.col("line"), "\t", 1).alias("phone"),
        F.col("position").cast("bigint").alias("position"),
    )


def traffic_totals_by_flow_files(
    spark: SparkSession, tables_dir: str, n: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Per-phone totals as n TSV files in one order, largest total first; returns them with file and rank.

    Files hold equal numbers of phones. Bad lines go to a quarantine table.
    """
    out_dir = new_dir(spark, out_dir, "traffic-by-flow")
    log = traffic_log(spark, tables_dir)
    write_quarantine(log, f"{out_dir}/quarantine")
    totals = T.traffic_totals(T.traffic_records(log))
    ranked, n_phones = with_overall_rank(totals, F.col("sum_flow").desc(), F.col("phone").asc())
    placed = ranked.withColumn("file", F.floor((F.col("rank") - 1) * n / F.lit(max(n_phones, 1))).cast("int"))
    write_bucket_files(placed, f"{out_dir}/totals", "file", n, ["rank"], TOTALS_COLUMNS)
    lines = read_lines_with_position(spark, f"{out_dir}/totals").withColumn("file", part_number(F.col("file_name")))
    sizes = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    fields = split_tsv_from_end(F.col("line"), TOTALS_COLUMNS)
    return lines.join(F.broadcast(starts), "file").select(
        *[f.cast(t).alias(c) for f, c, t in zip(fields, TOTALS_COLUMNS, TOTALS_TYPES)],
        "file",
        (F.col("before") + F.col("position")).cast("bigint").alias("rank"),
    )


def traffic_log_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the log as a typed table, one folder per event day, each log_id once; returns it.

    Invalid lines go to a quarantine table, once per log_id too. Rows without
    an event time are in a folder of their own. A large day is written by several tasks.
    """
    out_dir = new_dir(spark, out_dir, "traffic-table")
    # Both tables are written from the same rows, so repeated ones are dropped once.
    log = materialize(traffic_log(spark, tables_dir).select("log_id", "source_file", "event_time", "line").dropDuplicates(["log_id"]))
    write_quarantine(log, f"{out_dir}/quarantine")
    typed = T.valid_traffic(log).select(
        "log_id", "event_time", utc_day(F.col("event_time")).alias("day"),
        "phone", "ip", "domain", "up_flow", "down_flow", "status",
    )
    typed.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(f"{out_dir}/rows")
    return spark.read.schema(typed.schema).parquet(f"{out_dir}/rows").select(typed.columns)


def traffic_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: n_rows, n_valid, n_invalid, n_extra_copies."""
    parsed = T.with_traffic_fields(traffic_log(spark, tables_dir))
    valid = F.col("reason").isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(valid.cast("bigint")).alias("n_valid"),
        F.sum((~valid).cast("bigint")).alias("n_invalid"),
        (F.count(F.lit(1)) - F.count_distinct("log_id")).alias("n_extra_copies"),
    )


def traffic_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """domain, n_lines, up_flow, down_flow, sum_flow."""
    valid = T.valid_traffic(traffic_log(spark, tables_dir))
    return T.traffic_summary(valid, "domain")


def traffic_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """status (as written), n_lines, up_flow, down_flow, sum_flow."""
    valid = T.valid_traffic(traffic_log(spark, tables_dir))
    return T.traffic_summary(valid, "status")


def phone_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """phone, day (UTC, of event time), n_lines and flows; rows without event time left out."""
    valid = T.valid_traffic(traffic_log(spark, tables_dir)).filter(F.col("event_time").isNotNull())
    return T.traffic_summary(valid.withColumn("day", utc_day(F.col("event_time"))), "phone", "day")


def traffic_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hour (UTC, null for missing event time), n_lines, n_phones and flows."""
    valid = T.valid_traffic(traffic_log(spark, tables_dir)).withColumn(
        "hour", utc_hour(F.col("event_time"))
    )
    agg = valid.groupBy("hour").agg(
        *T.flow_sums(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("phone").alias("n_phones"))
    )
    return T.with_sum_flow(agg)


def late_arrival_report(spark: SparkSession, tables_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: n_rows, n_late (delay above the limit), max_delay_s."""
    log = traffic_log(spark, tables_dir).filter(F.col("event_time").isNotNull())
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    rows = log.select(utc_day(F.col("event_time")).alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("delay") > F.lit(limit_seconds * 1_000_000)).cast("bigint")).alias("n_late"),
        whole_seconds(F.max("delay")).alias("max_delay_s"),
    )


def redelivered_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id, n_copies for ids delivered more than once."""
    counts = traffic_log(spark, tables_dir).groupBy("log_id").agg(F.count(F.lit(1)).alias("n_copies"))
    return counts.filter(F.col("n_copies") > 1)


def traffic_log_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the log with each log_id once and returns it.

    Rows sharing a log_id are identical copies, so distinct rows are exactly
    one row per log_id; a distinct is a hash aggregation on the whole row.
    """
    out_dir = out_dir or fresh_dir(spark, "traffic-dedup")
    log = traffic_log(spark, tables_dir)
    log.distinct().write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def hot_phone_report(spark: SparkSession, tables_dir: str, share_min: float = 0.01) -> DataFrame:
    """phone, n_lines, share for phones holding at least share_min of valid lines."""
    valid = T.valid_traffic(traffic_log(spark, tables_dir))
    per_phone = materialize(valid.groupBy("phone").agg(F.count(F.lit(1)).alias("n_lines")))
    total = per_phone.select(F.sum("n_lines")).first()[0] or 0
    return per_phone.filter(F.col("n_lines") >= F.lit(share_min * total)).select(
        "phone", "n_lines", (F.col("n_lines") / F.lit(float(total) if total else 1.0)).alias("share")
    )


def _all_prefix_buckets(spark: SparkSession) -> DataFrame:
    return spark.range(N_PREFIX_FILES).select(F.col("id").cast("int").alias("bucket"))


def prefix_bucket_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prefix file 0..4: n_phones, n_lines, up_flow, down_flow, sum_flow (zeros when empty)."""
    valid = with_prefix_bucket(T.valid_traffic(traffic_log(spark, tables_dir)))
    agg = valid.groupBy("bucket").agg(
        *T.flow_sums(F.count_distinct("phone").alias("n_phones"), F.count(F.lit(1)).alias("n_lines"))
    )
    filled = _all_prefix_buckets(spark).join(agg, "bucket", "left")
    zero = F.lit(0).cast("bigint")
    out = filled.select(
        "bucket",
        *[F.coalesce(c, zero).alias(c) for c in ("n_phones", "n_lines", "up_flow", "down_flow")],
    )
    return T.with_sum_flow(out)


def top_phones_by_traffic(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """rank, phone and flows for the k phones with the largest sum_flow (ties by phone bytes)."""
    order = [F.col("sum_flow").desc(), F.col("phone").asc()]
    best = phone_totals(spark, tables_dir).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *TOTALS_COLUMNS)


def distinct_phones_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """bucket, n_phones_est: HyperLogLog++ distinct phones per prefix file, in fixed memory."""
    valid = with_prefix_bucket(T.valid_traffic(traffic_log(spark, tables_dir)))
    agg = valid.groupBy("bucket").agg(F.approx_count_distinct("phone", rsd).alias("n_phones_est"))
    return _all_prefix_buckets(spark).join(agg, "bucket", "left").select(
        "bucket", F.coalesce("n_phones_est", F.lit(0)).cast("bigint").alias("n_phones_est")
    )


def traffic_quantiles_approx(
    spark: SparkSession, tables_dir: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """p, value: approximate percentiles of per-phone sum_flow (rank error about 1/accuracy)."""
    totals = phone_totals(spark, tables_dir)
    q = totals.agg(
        F.percentile_approx("sum_flow", list(probabilities), accuracy).alias("values")
    )
    return q.select(
        F.posexplode("values").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("bigint").alias("value"),
    )


def sampled_traffic_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """bucket, n_lines_est, sum_flow_est from a Bernoulli sample of valid lines, scaled up."""
    valid = with_prefix_bucket(T.valid_traffic(traffic_log(spark, tables_dir)))
    kept = valid.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = kept.groupBy("bucket").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("n_lines_est"),
        (F.sum("sum_flow") / F.lit(fraction)).alias("sum_flow_est"),
    )
    return _all_prefix_buckets(spark).join(agg, "bucket", "left").select(
        "bucket",
        F.coalesce("n_lines_est", F.lit(0.0)).alias("n_lines_est"),
        F.coalesce("sum_flow_est", F.lit(0.0)).alias("sum_flow_est"),
    )



def traffic_anomaly_phones(
    spark: SparkSession,
    tables_dir: str,
    recent_hours: int = 24,
    z_threshold: float = 4.0,
    min_active_hours: int = 6,
    least_spread: float = 0.1,
    least_std: float = 1000.0,
) -> DataFrame:
    """Per phone: normal hourly traffic, recent hourly traffic and whether they differ.

    The event-time span is cut into a baseline and the last ``recent_hours``
    hours. A phone's normal traffic is the mean and standard deviation of its
    sum_flow per hour over every baseline hour, idle hours counting as zero.
    Its recent mean is compared with the normal mean in units of the standard
    error for that many hours; a phone is flagged when the score reaches
    ``z_threshold`` and it was active in at least ``min_active_hours``
    baseline hours, or in none: a new phone's normal traffic is zero. The
    deviation counts as at least ``least_spread`` of the mean and ``least_std``
    bytes, so a phone with constant traffic has a score too. Hourly totals are computed once per (phone, hour), so the
    work is one aggregation over the log and one over its hourly totals.
    """
    valid = T.valid_traffic(traffic_log(spark, tables_dir)).filter(F.col("event_time").isNotNull())
    hourly = valid.groupBy("phone", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.sum("sum_flow").cast("double").alias("flow")
    )
    # The span's first and last hours come from the scan with a global min/max
    # (partial per task), not from the hourly totals, which would need their
    # shuffle run once more just for two values.
    bounds = valid.select(
        utc_hour(F.min("event_time")).alias("lo"), utc_hour(F.max("event_time")).alias("hi")
    ).first()
    if bounds["hi"] is None:
        return spark.createDataFrame(
            [],
            "phone string, baseline_mean double, baseline_std double, recent_mean double, "
            "z_score double, is_anomaly boolean",
        )
    hour_s = 3600
    cut_s = int(bounds["hi"].timestamp()) - (recent_hours - 1) * hour_s
    n_base = max(0, (cut_s - int(bounds["lo"].timestamp())) // hour_s)
    n_recent = recent_hours
    in_recent = F.unix_seconds(F.col("hour")) >= F.lit(cut_s)
    base_flow = F.when(~in_recent, F.col("flow"))
    per_phone = hourly.groupBy("phone").agg(
        F.sum(base_flow).alias("base_sum"),
        F.sum(base_flow * base_flow).alias("base_sq"),
        F.count(base_flow).alias("base_active"),
        F.sum(F.when(in_recent, F.col("flow"))).alias("recent_sum"),
    )
    nb = F.lit(float(max(n_base, 1)))
    mean = F.coalesce(F.col("base_sum"), F.lit(0.0)) / nb
    var = F.greatest(F.coalesce(F.col("base_sq"), F.lit(0.0)) / nb - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    floor = F.greatest(std, mean * least_spread, F.lit(least_std))
    recent = F.coalesce(F.col("recent_sum"), F.lit(0.0)) / F.lit(float(n_recent))
    z = (recent - mean) / (floor / F.lit(float(n_recent) ** 0.5))
    scored = per_phone.select(
        "phone",
        mean.alias("baseline_mean"),
        std.alias("baseline_std"),
        recent.alias("recent_mean"),
        z.alias("z_score"),
        F.col("base_active"),
    )
    flagged = (F.abs(F.col("z_score")) >= F.lit(z_threshold)) & (
        (F.col("base_active") >= F.lit(min_active_hours)) | (F.col("base_active") == 0)
    )
    return scored.withColumn("is_anomaly", F.coalesce(flagged, F.lit(False))).drop("base_active")


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic by domain, status and day, with all subtotals and the grand total.

    ``level`` names the columns that a row is for, joined by commas; the others
    are null. Lines are added up once, and all subtotals come from those sums.
    """
    keys = ["domain", "status", "day"]
    valid = T.valid_traffic(traffic_log(spark, tables_dir)).withColumn("day", utc_day(F.col("event_time")))
    flows = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("up_flow", "down_flow")]
    finest = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), *flows)
    cube = finest.cube(*keys).agg(
        F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]).alias("level"),
        F.sum("n_lines").alias("n_lines"),
        *[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("up_flow", "down_flow")],
    )
    return cube.select("level", *keys, "n_lines", "up_flow", "down_flow")
