"""Roll-ups over a file inventory (path, length), whatever produced it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.paths import under_root

#: A scheme, an optional host, and the slashes before a path.
STORE = r"[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/+"


def directory_summary(inventory: DataFrame, root: str) -> DataFrame:
    """name, is_file, n_files, n_bytes for each direct child of ``root``.

    ``inventory`` lists files only (path, length), as :func:`list_files`
    returns; a child is a file when its own path is listed. A scheme and host
    before a path, as in ``file:/data``, do not count, in the listing or in ``root``.
    """
    inventory = inventory.withColumn("path", F.regexp_replace("path", f"^{STORE}", "/"))
    root_path = re.sub(f"^{STORE}", "/", root).rstrip("/")
    prefix = f"{root_path}/" if root_path else "/"
    below = inventory.filter(under_root("path", root_path or "/"))
    rest = F.substring(F.col("path"), len(prefix) + 1, 2147483647)
    named = below.withColumn("name", F.substring_index(rest, "/", 1))
    return named.groupBy("name").agg(
        F.max(F.col("path") == F.concat(F.lit(prefix), F.col("name"))).alias("is_file"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("bigint").alias("n_bytes"),
    )
