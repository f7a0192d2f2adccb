"""Joins and sessions on a timeline, against plain Python and reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, duck, rows, same_rows
from loomkit.operators.timeline import last_at_or_before, sessions, totals_around
from loomkit.plans import phones, phones_sql, traffic, traffic_sql, visits, visits_sql

START = dt.datetime(2026, 3, 1)
TABLES = ["traffic_log", "url_visits"]


def _plain(found: list[tuple]) -> list[tuple]:
    return [tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in found]


@pytest.fixture(scope="module")
def events():
    """Made-up visits and lines over three hosts, one of them busy, with ties, nulls and repeated rows."""
    rng = random.Random(1)
    time = lambda: START + dt.timedelta(seconds=rng.choice([rng.randrange(600), rng.randrange(200_000)]))
    host = lambda: rng.choice(["busy", "busy", "busy", "rare", None])
    left = [(i, host(), time()) for i in range(120)] + [(500, "unknown", START), (501, "busy", START - dt.timedelta(days=9))]
    right = [(i, host(), rng.choice([time(), time(), None]), rng.randrange(9)) for i in range(150)]
    return left + left[:7], right + right[:9]


@pytest.fixture(scope="module")
def tables(spark, events):
    left, right = events
    return spark.createDataFrame(left, "id long, host string, at timestamp"), spark.createDataFrame(right, "line long, host string, time timestamp, size long")


def test_last_row_carries_over_time_slices(tables, events):
    left, right = events
    expected = set()
    for i, host, at in left:
        known = [(time, line) for line, h, time, _ in right if h == host and host and time and time <= at]
        expected.add((i, at, *max(known, default=(None, None))))
    found = last_at_or_before(*tables, "host", "at", "time", "line").select("id", "at", "time", "line")
    assert sorted(_plain(rows(found)), key=str) == sorted(expected, key=str)


def test_totals_around_include_both_ends(tables, events):
    left, right = events
    reach = dt.timedelta(seconds=100)
    expected = {i: sum(s for _, h, t, s in set(right) if h == host and host and t and at - reach <= t <= at + reach) for i, host, at in left}
    found = totals_around(*tables, "host", "id", "at", "time", F.lit(100_000_000), ["size"])
    assert dict(rows(found)) == expected and max(expected.values()) > 30


def test_sessions_end_after_more_than_the_gap(spark):
    seconds = [0, 599, 1199, 1800, 1800, 3000, 9000]
    table = spark.createDataFrame([("a", START + dt.timedelta(seconds=s), 1) for s in seconds] + [("b", START, 5), ("b", None, 7)], "k string, t timestamp, n long")
    found = sessions(table, "k", "t", 600_000_000, ["n"]).select("k", "session_start", "session_end", "n_rows", "n")
    at = lambda s: START + dt.timedelta(seconds=s)
    assert sorted(_plain(rows(found))) == [("a", at(0), at(1199), 3, 3), ("a", at(1800), at(1800), 2, 2), ("a", at(3000), at(3000), 1, 1), ("a", at(9000), at(9000), 1, 1), ("b", at(0), at(0), 1, 5)]


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (visits.visit_last_gateway_line, visits_sql.VISIT_LAST_GATEWAY_LINE_SQL),
        (visits.visit_traffic_nearby, visits_sql.VISIT_TRAFFIC_NEARBY_SQL),
        (visits.traffic_by_known_site, visits_sql.TRAFFIC_BY_KNOWN_SITE_SQL),
        (phones.phone_sessions, phones_sql.PHONE_SESSIONS_SQL),
        (phones.phone_retention, phones_sql.PHONE_RETENTION_SQL),
        (traffic.traffic_cube, traffic_sql.TRAFFIC_CUBE_SQL),
    ],
)
def test_jobs_agree_with_sql(spark, folder, job, sql):
    assert same_rows(_plain(rows(job(spark, folder))), _plain(duck(sql, folder, TABLES)))


def test_sketches_of_single_days_answer_for_weeks(spark, scratch):
    exact = dict(duck(phones_sql.ACTIVE_PHONES_TRAILING_SQL, ODD, TABLES))
    found = dict(rows(phones.active_phones_trailing(spark, ODD, out_dir=str(scratch / "sketches"))))
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - n) <= 0.05 * n for day, n in exact.items())
    assert spark.read.parquet(str(scratch / "sketches")).count() == len(exact)


def test_levels_of_the_cube_add_up(spark):
    levels = traffic.traffic_cube(spark, SMALL).groupBy("level").agg(F.sum("n_lines").alias("n")).collect()
    assert len(levels) == 8 and len({r["n"] for r in levels}) == 1
