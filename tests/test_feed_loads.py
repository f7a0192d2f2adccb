"""Loading feeds into tables with counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, duck, rows, same_rows
from loomkit.plans import loads, loads_sql

FEEDS = ["traffic_log", "url_visits", "order_lines", "friend_list_updates"]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_counts_agree_with_sql_and_with_the_tables(spark, folder, scratch):
    found = rows(loads.feeds_load_with_counts(spark, folder, str(scratch / "feeds")))
    assert same_rows(found, duck(loads_sql.FEEDS_LOAD_WITH_COUNTS_SQL, folder, FEEDS))
    for feed, n_read, n_copies, n_rejected, n_loaded in found:
        assert n_read == n_copies + n_rejected + n_loaded
        source = spark.read.parquet(f"{folder}/{feed}.parquet")
        tables = [spark.read.parquet(str(scratch / "feeds" / feed / f"table={t}")) for t in (loads.LOADED, loads.REJECTED)]
        assert [t.count() for t in tables] == [n_loaded, n_rejected]
        assert all(t.dtypes == source.dtypes for t in tables)


def test_an_empty_feed_and_an_existing_table(spark, scratch):
    empty = spark.createDataFrame([], "id long, x string")
    counts = loads.load_feed(empty, F.col("x").isNull(), str(scratch / "feed"))
    assert counts == {"n_read": 0, "n_copies": 0, "n_rejected": 0, "n_loaded": 0}
    assert spark.read.parquet(str(scratch / "feed" / "table=loaded")).columns == ["id", "x"]
    with pytest.raises(FileExistsError):
        loads.load_feed(empty, F.col("x").isNull(), str(scratch / "feed"))
