"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
SMALL = str(DATA_ROOT / "sf0.001")
MEDIUM = str(DATA_ROOT / "sf0.01")
ODD = str(DATA_ROOT / "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("loomkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture()
def scratch(tmp_path: Path) -> Path:
    return tmp_path


def duck(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    """Runs SQL in DuckDB over the named Parquet tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    return sorted(a, key=key) == sorted(b, key=key)
