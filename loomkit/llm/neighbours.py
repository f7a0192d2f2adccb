"""Approximate nearest neighbours from a forest of hash strings.

Each tree writes a vector as a string: character i names the axis, and its
direction, that is nearest to the vector after the tree's i-th random rotation.
Vectors with a common prefix lie in the same directions. A search starts from
the longest prefixes that suit most queries. Each query whose neighbours are not
sure there ascends to shorter ones, in all trees at once; at level 0 all vectors
are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, LEVELS, SIBLINGS = 20, 3, 4
#: Vectors that one search task compares with its queries.
BLOCK_ROWS = 20_000


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def characters(vectors: np.ndarray, tree: int, level: int, nearest: int = 1) -> np.ndarray:
    """The ``nearest`` characters of each vector at one place of a tree's strings, best first."""
    n = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng([tree, level]).standard_normal((n, n)))[0]
    along = vectors @ rotation
    return np.argsort(-np.concatenate([along, -along], axis=1), axis=1, kind="stable")[:, :nearest]


def prefixes(vectors: np.ndarray, tree: int, level: int, nearest: int = 1) -> np.ndarray:
    """Codes of prefixes of ``level`` characters; the last character takes its ``nearest`` values in turn."""
    code = np.full((len(vectors), 1), tree, np.int64)
    for i in range(level):
        code = code * (2 * vectors.shape[1]) + characters(vectors, tree, i, nearest if i == level - 1 else 1)
    return code


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a finite vector that is not all zero."""
    v = F.col(f"`{vector}`").cast("array<double>")
    rows = table.select(F.col(f"`{vec_id}`").cast("long").alias("id"), v.alias("vector")).filter("id is not null and vector is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(finite & F.exists("vector", lambda x: x != 0))


def nearest_in_blocks(index: DataFrame, queries: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` nearest index vectors (``id``) to each query (``query``) among those with equal keys."""

    def search(of_index: pa.Table, of_queries: pa.Table) -> pa.Table:
        ids, xs = of_index["id"].to_numpy(), _matrix(of_index["vector"])
        found: tuple[list, list, list] = ([], [], [])
        for query, q in zip(of_queries["query"].to_pylist(), _matrix(of_queries["vector"])):
            if not len(ids):
                break
            distances = np.sqrt(((xs - q) ** 2).sum(axis=1))
            best = np.lexsort((ids, distances))[:k] if len(ids) <= 4 * k else None
            if best is None:
                close = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
                best = close[np.lexsort((ids[close], distances[close]))[:k]]
            for column, values in zip(found, ([query] * len(best), ids[best], distances[best])):
                column.extend(values)
        return pa.table({"query": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()), "distance": pa.array(found[2], pa.float64())})

    return index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query long, id long, distance double")


def _best(found: DataFrame, k: int, id_column: str = "id") -> DataFrame:
    """The ``k`` nearest of what was found for each query, with the number of times each was found."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", id_column))
    counted = found.groupBy("query", id_column, "distance").agg(F.count(F.lit(1)).alias("times"))
    return counted.withColumn("rank", rank).filter(F.col("rank") <= k)


def _split(index: DataFrame, queries: DataFrame, rows_per_key: int) -> tuple[DataFrame, DataFrame]:
    """Deals each key's index rows to blocks; queries go to every block."""
    blocks = max(1, -(-rows_per_key // BLOCK_ROWS))
    dealt = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt, queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def _keyed(rows: DataFrame, id_column: str, level: int, nearest: int) -> DataFrame:
    """One row for each tree and prefix under which a vector is stored or sought."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for tree in range(TREES if level else 1):
                codes = prefixes(vectors, tree, level, nearest)
                for column in codes.T:
                    yield pa.RecordBatch.from_arrays([batch.column(id_column), batch.column("vector"), pa.array(column)], [id_column, "vector", "key"])

    return rows.select(id_column, "vector").mapInArrow(spread, f"{id_column} long, vector array<double>, key long")


def fitting_level(index: DataFrame, queries: DataFrame, k: int, recall: float, sample: int) -> int:
    """The longest prefix that finds enough of the true neighbours of some sample queries.

    ``sample`` queries are compared with every vector, in blocks. A query's own
    vector is always found, so it does not count.
    """
    some = queries.orderBy(F.xxhash64("query")).limit(sample)
    dealt, sought = _split(index, some, index.count())
    others = nearest_in_blocks(dealt, sought, ["block"], k + 1).filter("distance > 0")
    true = _best(others, k).join(index, "id").select("query", F.col("vector").alias("near"))
    pairs = true.join(some, "query").select("vector", "near").toArrow()
    if not pairs.num_rows:
        return 0
    asked, near = _matrix(pairs["vector"]), _matrix(pairs["near"])
    for level in range(LEVELS, 0, -1):
        met = np.zeros(len(near), bool)
        for tree in range(TREES):
            met |= (prefixes(asked, tree, level, SIBLINGS) == prefixes(near, tree, level)).any(axis=1)
        if met.mean() >= recall:
            return level
    return 0


def nearest_at(index: DataFrame, queries: DataFrame, level: int, k: int) -> DataFrame:
    """The ``k`` nearest vectors to each query among those that share a prefix of ``level`` characters in some tree."""
    stored, sought = _keyed(index, "id", level, 1), _keyed(queries, "query", level, SIBLINGS if level else 1)
    fullest = stored.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    stored, sought = _split(stored, sought, fullest)
    return _best(nearest_in_blocks(stored, sought, ["key", "block"], k), k)


def settled_queries(found: DataFrame, k: int, recall: float) -> DataFrame:
    """Queries with ``k`` neighbours, of which the trees have likely missed no more than ``recall`` allows.

    How many other trees find a neighbour again shows the chance that one tree
    finds such a neighbour, and so the chance that all trees miss one.
    """
    others = found.filter("distance > 0").groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("times") - 1) / (TREES - 1)).alias("again"))
    return others.filter((F.col("n") >= k) & (1 - F.pow(1 - F.col("again"), F.lit(TREES)) >= recall)).select("query")


def nearest_in_forest(index: DataFrame, queries: DataFrame, level: int, k: int, recall: float) -> DataFrame:
    """The ``k`` nearest vectors to each query besides its own, which is found too; unsettled queries ascend from ``level``."""
    settled = []
    while level:
        found = nearest_at(index, queries, level, k + 1).checkpoint()
        sure = settled_queries(found, k, recall).checkpoint()
        settled.append(found.join(sure, "query", "left_semi"))
        queries = queries.join(sure, "query", "left_anti").checkpoint()
        if queries.isEmpty():
            break
        level -= 1
    else:
        settled.append(nearest_at(index, queries, 0, k + 1))
    return reduce(DataFrame.unionByName, settled)


def nearest_neighbours(
    table: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.93, sample: int = 100
) -> DataFrame:
    """The ``k`` nearest vectors to each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the column ``id``. Every usable vector is
    indexed, and a query never finds itself. Ranks start at 1; equal distances
    go by the smaller id. Null, all-zero and non-finite vectors take no part,
    nor do those whose length is not the most common one. With ``k`` candidates
    or fewer, all are returned. Rows with equal ids are taken as one vector each.

    Equal vectors are indexed once, with their smallest ids, so a vector that
    a third of all rows share costs one comparison. The search starts at the
    deepest level that reaches ``recall`` on ``sample`` queries; queries that
    need more candidates ascend from there, each as far as it must.
    """
    rows = usable_vectors(table, vec_id, vector)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.filter(F.size("vector") == (lengths[0]["n"] if lengths else 0)).distinct()
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.withColumn("rank", rank).filter(F.col("rank") <= k + 1)
    same = few.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("members")).checkpoint()
    index = same.select("id", "vector")
    queries = rows.filter(is_query(F.col("id"))).select(F.col("id").alias("query"), "vector")

    level = fitting_level(index, queries, k, recall, sample)
    classes = nearest_in_forest(index, queries, level, k, recall)
    members = classes.join(same.select("id", "members"), "id").select("query", "distance", F.explode("members").alias("member"))
    return _best(members.filter("member <> query"), k, "member").select(
        F.col("query").alias("query_id"), "rank", F.col("member").alias("vec_id"), F.col("distance").alias("score")
    )
