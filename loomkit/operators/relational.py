"""Joins and top rows per group.

``lookup_join`` attaches dimension columns to a fact table. With
``map_side=True`` the dimension is shipped whole to every task (a broadcast
hash join), so the facts are never shuffled, which also makes a hot key
harmless. Broadcasting is only done after measuring the dimension: above the
limit the join raises an error, and the plain join has to be used.

``top_per_group`` keeps the best k rows of each group. The ranking filter is
planned as a window group limit: each task keeps its own best k per group
before the shuffle, so a giant group moves k rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.sinks.workspace import materialize

# Dimensions above this many bytes of column data are not broadcast.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: Pairs of group members that one task makes and counts.
PAIRS_PER_TASK = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of the DataFrame's column values, measured with one aggregation."""
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = F.sum(sum(sizes[1:], sizes[0]) + F.lit(16)) if sizes else F.count(F.lit(1))
    value = df.select(total.cast("bigint")).first()[0]
    return int(value or 0)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    map_side: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join of facts with a dimension; with ``map_side``, every task gets the whole dimension.

    A dimension above ``max_broadcast_bytes`` cannot be joined map-side and raises an error.
    """
    if map_side:
        size = estimated_bytes(dim)
        if size > max_broadcast_bytes:
            raise ValueError(f"{size} bytes are too many for a map-side join; join without map_side instead")
        return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how)


def pairs_within(df: DataFrame, group: str, member: str, per_block: int) -> DataFrame:
    """``group``, a, b for every two members a < b of a group; rows of ``df`` are distinct.

    The members of a group are split into blocks of about ``per_block``, and
    every two blocks meet under a key of their own, so the pairs of a very
    large group are spread over many tasks.
    """
    blocks = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / per_block).cast("int").alias("blocks"))
    sized = df.join(blocks, group)
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = sized.select(F.col(member).alias("a"), group, own.alias("block"), every.alias("other"))
    right = sized.select(F.col(member).alias("b"), group, every.alias("block"), own.alias("other"))
    # Shipping one side whole would leave all pairs of a stretch of rows to one task.
    pairs = left.join(right.hint("merge"), [group, "block", "other"])
    return pairs.filter(F.col("a") < F.col("b")).select(group, "a", "b")


@contextmanager
def tasks_for_pairs(df: DataFrame, group: str) -> Iterator[None]:
    """Inside, shuffles have a task for every ``PAIRS_PER_TASK`` pairs within the groups of ``df``.

    A few rows make very many pairs, so neither the bytes of the rows nor a
    fixed number of tasks bounds what a task holds. Tables must be computed
    inside, as :func:`materialize` does.
    """
    conf = df.sparkSession.conf
    members = F.count(F.lit(1)).cast("double")
    pairs = df.groupBy(group).agg((members * members / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    tasks = max(int(pairs / PAIRS_PER_TASK) + 1, df.sparkSession.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def partner_counts(pairs: DataFrame, member: str, partner: str, n: str) -> DataFrame:
    """``member``, ``partner`` and ``n``, the number of rows of that pair, for each pair a, b both ways round."""
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias(n))
    ways = F.array(*[F.struct(F.col(x).alias(member), F.col(y).alias(partner), n) for x, y in ("ab", "ba")])
    return counts.select(F.inline(ways))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """The best k rows per group by ``order``, with their rank from 1.

    With ``dense=True`` identical sort keys share a rank, which keeps exact
    copies of a row together so that they can be dropped afterwards.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranker = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, ranker.over(w)).filter(F.col(rank_col) <= k)


def with_overall_rank(df: DataFrame, *order: Column) -> tuple[DataFrame, int]:
    """``df`` with ``rank``, each row's number from 1 in the order, and the number of rows.

    The sort is spread over tasks. A row's rank is its place in its partition
    plus the rows of the partitions before; only their sizes, one row each,
    come together. The order must leave no ties.
    """
    ordered = materialize(df.orderBy(*order)).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    sizes = ordered.groupBy("_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = materialize(sizes.withColumn("_before", F.coalesce(before, F.lit(0))))
    n_rows = starts.select(F.sum("_n")).first()[0] or 0
    rank = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return ordered.join(F.broadcast(starts), "_part").select(*df.columns, rank.alias("rank")), int(n_rows)


def best_per_group(df: DataFrame, group: Sequence[str], sort_key: Column, fields: Sequence[str]) -> DataFrame:
    """The row with the smallest ``sort_key`` per group, as an aggregate.

    ``min`` over a struct combines partially before the shuffle, so a large
    or hot group costs one row per task.
    """
    best = F.min(F.struct(sort_key.alias("k"), *[F.col(f) for f in fields])).alias("best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"best.{f}").alias(f) for f in fields])
