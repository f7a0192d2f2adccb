"""A uniform shuffle of a table into shards of exactly equal row counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.rows import packed, unpacked

#: Rows of one shard that are written together by one task.
BLOCK_ROWS = 10_000


def hypergeometric(rng: np.random.Generator, marked: int, others: int, draws: int) -> int:
    """How many of ``draws`` items taken without return are marked ones; exact for any size.

    Weights are built outward from the most likely count by their ratios, until
    they no longer matter in double precision.
    """
    low, high = max(0, draws - others), min(marked, draws)
    if low == high:
        return low
    total = marked + others
    mode = min(max((draws + 1) * (marked + 1) // (total + 2), low), high)
    share = marked / total
    reach = int(12 * (draws * share * (1 - share)) ** 0.5) + 40
    up = np.arange(mode, min(high, mode + reach), dtype=np.float64)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=np.float64)
    above = np.cumprod((marked - up) * (draws - up) / ((up + 1) * (others - draws + up + 1)))
    below = np.cumprod(down * (others - draws + down) / ((marked - down + 1) * (draws - down + 1)))
    weights = np.concatenate([below[::-1], [1.0], above])
    sums = np.cumsum(weights)
    return mode - len(below) + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, as a uniform shuffle would have it.

    Every line sums to its partition's rows and every column to its shard's size;
    sizes differ by one at most. Memory grows with partitions, not with rows.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    free = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        rest = sum(free)
        for j in range(shards):
            rest -= free[j]
            matrix[i, j] = hypergeometric(rng, free[j], rest, n)
            free[j] -= int(matrix[i, j])
            n -= int(matrix[i, j])
    return matrix


def permuted(position: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed pseudo-random permutation of 0 to size - 1, computed for single positions.

    Four Feistel rounds permute the next larger square power of two; a value
    that falls outside is sent through again until it is inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(0, 2**64, 4, dtype=np.uint64)
    out = position.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mix = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mix >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows of ``df`` with ``shard`` (0 to shards - 1) and ``slot`` (its place in the shard, from 0).

    A first job counts the rows of each partition. From these counts, one draw
    fixes how many rows go from each partition to each shard. Each task then
    deals its own rows out in random order, and the rows that meet in a shard
    are permuted again, by a formula that gives each its slot. Rows are sent to
    blocks of ``block_rows`` slots and sorted there, so no task holds a shard.

    ``df`` must give the same rows in the same order each time it is read, as a
    table of files does; write anything else to a table first. A partition that
    changes its row count between the two readings raises an error. Nulls,
    repeated rows and empty texts are rows like others; an empty table gives no
    rows. Input columns named ``shard`` or ``slot`` are replaced.
    """
    counts = {r["p"]: r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(counts)
    matrix = communication_matrix([counts[p] for p in parts], shards, seed)
    before = np.cumsum(matrix, axis=0) - matrix
    sizes = matrix.sum(axis=0)
    lines = {p: i for i, p in enumerate(parts)}
    plan = df.sparkSession.sparkContext.broadcast((lines, matrix, before, sizes))

    @F.pandas_udf("shard int, slot long")
    def destination(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lines, matrix, before, sizes = plan.value
        part, seen, shard, slot = None, 0, np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in ids:
            at = batch.to_numpy()
            if not len(at):
                yield pd.DataFrame({"shard": shard[:0], "slot": slot[:0]})
                continue
            if part is None:
                part = int(at[0]) >> 33
                line = lines.get(part)
                if line is None:
                    raise RuntimeError("df gave other rows when it was read again; write it to a table first")
                dealt = np.repeat(np.arange(len(sizes), dtype=np.int32), matrix[line])
                shard = np.random.default_rng([seed, part]).permutation(dealt)
                slot = np.zeros(len(shard), np.int64)
                for j, size in enumerate(sizes):
                    mine = np.flatnonzero(shard == j)
                    slot[mine] = permuted(before[line, j] + np.arange(len(mine)), int(size), seed * 1_000_003 + j)
            place = at & ((1 << 33) - 1)
            if place[-1] >= len(shard):
                raise RuntimeError("df gave other rows when it was read again; write it to a table first")
            seen += len(place)
            yield pd.DataFrame({"shard": shard[place], "slot": slot[place]})
        if seen != len(shard):
            raise RuntimeError("df gave other rows when it was read again; write it to a table first")

    placed = packed(df).withColumn("to", destination.asNondeterministic()(F.monotonically_increasing_id()))
    blocks = max(1, -(-int(sizes.sum()) // block_rows))
    sent = placed.select("row", F.col("to.shard").alias("shard"), F.col("to.slot").alias("slot"))
    sent = sent.repartition(blocks, "shard", F.floor(F.col("slot") / block_rows)).sortWithinPartitions("shard", "slot")
    return unpacked(sent, "shard", "slot")
