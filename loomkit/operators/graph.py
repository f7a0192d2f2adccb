"""Friend lists as a graph: parsing, pair analytics and iterative algorithms.

A list line is ``person:friend,friend,...``. Parsing splits at the first ':',
trims U+0020 around every name and drops empty entries. Lines that are blank
are skipped; lines without ':' or without a person are set aside.

Pair analytics (mutual pairs, common friends, suggestions, triangles) are
self-joins on the edge table. The output of common friends is, by definition,
every pair that shares a friend, so its size is the sum over friends of
(listers choose 2); the listers of a very popular friend are split into blocks
that meet in tasks of their own.

Iterative algorithms (components, PageRank, hop distance) run one DataFrame
job per round and write the round's state to the checkpoint folder, so the
plan never grows with the number of rounds and a lost executor only costs the
current round.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.operators.relational import estimated_bytes, pairs_within, partner_counts, tasks_for_pairs
from loomkit.sinks.workspace import ensure_checkpoint_dir, materialize

#: Persons listing one friend that are paired with as many others under one key.
LISTERS_PER_BLOCK = 1_000
#: Ranks above this many bytes are not shipped to every task, as each round ships them again.
MAX_SHIPPED_RANKS = 4 * 1024 * 1024


def parse_lists(lists: DataFrame, *keep: str) -> DataFrame:
    """list_id, kept columns, line, status ('ok', 'blank' or 'bad'), person, friends (array).

    A null line is blank.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    has_colon = F.instr(line, ":") > 0
    left = F.trim(F.substring_index(line, ":", 1))
    right = F.when(has_colon, F.expr("substring(line, instr(line, ':') + 1)"))
    friends = F.filter(F.transform(F.split(right, ",", -1), lambda x: F.trim(x)), lambda x: x != "")
    status = (
        F.when(F.trim(line) == "", F.lit("blank"))
        .when(~has_colon | (left == ""), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )
    return lists.select("list_id", *keep, "line", status.alias("status"), left.alias("person"), friends.alias("friends"))


def bad_lines(lists: DataFrame) -> DataFrame:
    """list_id, line of lines that cannot be parsed (no ':' or no person)."""
    return parse_lists(lists).filter(F.col("status") == "bad").select("list_id", "line")


def edges(lists: DataFrame) -> DataFrame:
    """person, friend: distinct directed edges without self-listings."""
    parsed = parse_lists(lists).filter(F.col("status") == "ok")
    pairs = parsed.select("person", F.explode("friends").alias("friend"))
    return pairs.filter(F.col("person") != F.col("friend")).distinct()


def nodes(lists: DataFrame) -> DataFrame:
    """person: every name with a parsed line or listed as a friend."""
    parsed = parse_lists(lists).filter(F.col("status") == "ok")
    persons = parsed.select("person")
    friends = parsed.select(F.explode("friends").alias("person"))
    return persons.union(friends).distinct()


def undirected(e: DataFrame) -> DataFrame:
    """a, b with a < b: each linked pair once, whichever side listed the other."""
    return e.select(
        F.least("person", "friend").alias("a"), F.greatest("person", "friend").alias("b")
    ).distinct()


def mutual_pairs(e: DataFrame) -> DataFrame:
    """a, b with a < b where each lists the other."""
    back = e.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    both = e.join(back, ["person", "friend"])
    return both.filter(F.col("person") < F.col("friend")).select(
        F.col("person").alias("a"), F.col("friend").alias("b")
    )


def shared_friend_rows(e: DataFrame, listers: int = LISTERS_PER_BLOCK) -> DataFrame:
    """friend, a, b for a < b that both list ``friend``."""
    return pairs_within(e, "friend", "person", listers)


def common_friends(e: DataFrame) -> DataFrame:
    """a, b, common (ascending), n_common for every pair sharing a listed friend."""
    e = materialize(e)
    with tasks_for_pairs(e, "friend"):
        return materialize(
            shared_friend_rows(e).groupBy("a", "b").agg(
                F.sort_array(F.collect_list("friend")).alias("common"), F.count(F.lit(1)).alias("n_common")
            )
        )


def suggestions(e: DataFrame, k: int) -> DataFrame:
    """person, rank, suggestion, shared: up to k non-listed persons by shared friends."""
    e = materialize(e)
    both = partner_counts(shared_friend_rows(e), "person", "suggestion", "shared")
    listed = e.select("person", F.col("friend").alias("suggestion"))
    fresh = both.join(listed, ["person", "suggestion"], "left_anti")
    w = Window.partitionBy("person").orderBy(F.col("shared").desc(), F.col("suggestion").asc())
    ranked = fresh.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    with tasks_for_pairs(e, "friend"):
        return materialize(ranked.select("person", F.col("rank").cast("int").alias("rank"), "suggestion", "shared"))


def degrees(e: DataFrame, names: DataFrame) -> DataFrame:
    """person, out_degree, in_degree for every name."""
    out_deg = e.groupBy("person").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("friend").alias("person")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        names.join(out_deg, "person", "left")
        .join(in_deg, "person", "left")
        .select(
            "person",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
    )


def triangles(e: DataFrame, names: DataFrame) -> DataFrame:
    """person, n_triangles over undirected links.

    Each link is oriented from the endpoint of lower degree to the higher one
    (ties by name), so every node's out-list is at most about sqrt(2m) long and
    the wedge join does O(m^1.5) work. A triangle is found once, at its
    lowest-ordered corner, then credited to all three corners.
    """
    links = undirected(e)
    ends = links.select(F.col("a").alias("n")).union(links.select(F.col("b").alias("n")))
    deg = ends.groupBy("n").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("n").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("n").alias("b"), F.col("d").alias("db"))
    with_deg = links.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("dst"),
    )
    o1 = oriented.select("src", F.col("dst").alias("y"))
    o2 = oriented.select("src", F.col("dst").alias("z"))
    wedges = o1.join(o2, "src").filter(F.col("y") < F.col("z"))
    closing = links.select(F.col("a").alias("y"), F.col("b").alias("z"))
    tri = wedges.join(closing, ["y", "z"])
    corners = tri.select(F.explode(F.array("src", "y", "z")).alias("person"))
    counts = corners.groupBy("person").agg(F.count(F.lit(1)).alias("n_triangles"))
    return names.join(counts, "person", "left").select(
        "person", F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")
    )


def connected_components(e: DataFrame, names: DataFrame) -> DataFrame:
    """person, component (smallest name of its set), size, ignoring edge direction.

    Each round gives every name the smallest label among itself and its
    neighbours, then jumps each label to its own label's label, which halves
    label chains. The labels only decrease, and a round without any change
    means every linked pair agrees, so each set carries its smallest name.
    """
    ensure_checkpoint_dir(e.sparkSession)
    links = undirected(e)
    adj = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).checkpoint()
    labels = names.select("person", F.col("person").alias("label")).checkpoint()
    while True:
        offered = adj.join(labels.withColumnRenamed("person", "dst"), "dst").select(
            F.col("src").alias("person"), "label"
        )
        spread = labels.union(offered).groupBy("person").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("person").alias("label"), F.col("label").alias("label2"))
        jumped = spread.join(hop, "label", "left").select(
            "person", F.least("label", F.coalesce("label2", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "person")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "person", F.col("label").alias("component"), F.col("size").cast("bigint").alias("size")
    )


@contextmanager
def _kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Inside, a checkpointed table stays known as partitioned and sorted by its key; adaptive plans forget it."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def pagerank(
    e: DataFrame,
    names: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-7,
    max_broadcast_bytes: int = MAX_SHIPPED_RANKS,
) -> DataFrame:
    """person, rank: PageRank over directed edges, dangling rank spread evenly.

    rank(v) = (1 - d) / N + d * (sum of rank(p) / out(p) over p listing v + D / N),
    with D the rank held by names listing nobody. Rounds stop once no name's
    rank changes by more than ``rel_tol`` of itself, so their number does not
    grow with the number of names.

    The edge table never moves after it is built. When the ranks table (one
    row per node) measures under ``max_broadcast_bytes`` it is shipped to
    every task; otherwise the edges are hash-partitioned by source once and
    each round's ranks come out partitioned the same way, so the join with
    the edges is local either way, and no ranks pass through the driver. Contributions are summed per target with
    partial aggregation before their shuffle, so a node listed by very many
    others costs one row per task. Every node also has a self-edge of weight 0
    that carries its old rank and whether it is dangling, so a round reads
    the previous ranks once. Each round is written to the checkpoint folder,
    which keeps the plan short and bounds what a lost executor costs.
    """
    spark = e.sparkSession
    ensure_checkpoint_dir(spark)
    n = names.count()
    if n == 0:
        return names.select("person", F.lit(0.0).alias("rank"))
    out_deg = e.groupBy("person").agg(F.count(F.lit(1)).alias("out"))
    links = e.join(out_deg, "person").select(
        F.col("person").alias("src"),
        F.col("friend").alias("dst"),
        (1.0 / F.col("out")).alias("w"),
        F.lit(False).alias("is_self"),
        F.lit(False).alias("dangling"),
    )
    selves = names.join(out_deg, "person", "left").select(
        F.col("person").alias("src"),
        F.col("person").alias("dst"),
        F.lit(0.0).alias("w"),
        F.lit(True).alias("is_self"),
        F.col("out").isNull().alias("dangling"),
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = names.select(F.col("person").alias("src"), F.lit(1.0 / n).alias("rank"))
    small = estimated_bytes(ranks) <= max_broadcast_bytes
    graph_edges = links.unionByName(selves)
    dangling = selves.filter("dangling").count() / n
    if small:
        return _settled_ranks(graph_edges.checkpoint(), ranks.checkpoint(), n, dangling, damping, rel_tol, ship=True)
    with _kept_partitioning(spark):
        graph_edges = graph_edges.repartition(parts, "src").sortWithinPartitions("src").checkpoint()
        ranks = ranks.repartition(parts, "src").checkpoint()
        return _settled_ranks(graph_edges, ranks, n, dangling, damping, rel_tol, ship=False)


def _settled_ranks(
    graph_edges: DataFrame, ranks: DataFrame, n: int, dangling: float, damping: float, rel_tol: float, ship: bool
) -> DataFrame:
    """person, rank after the last round; with ``ship`` every task gets all ranks."""
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        shipped = F.broadcast(ranks) if ship else ranks.hint("merge")
        moved = graph_edges.join(shipped, "src").groupBy("dst").agg(
            F.sum(F.col("w") * F.col("rank")).alias("inflow"),
            F.sum(F.when(F.col("is_self"), F.col("rank"))).alias("old"),
            F.max("dangling").alias("dangling"),
        )
        new = moved.select(
            F.col("dst").alias("src"),
            (F.lit(base) + damping * F.col("inflow")).alias("rank"),
            "old",
            "dangling",
        ).checkpoint()
        stats = new.select(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = new.select("src", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["change"] <= rel_tol:
            return ranks.select(F.col("src").alias("person"), "rank")


def hops_from(e: DataFrame, start: str) -> DataFrame:
    """person, hops: fewest listing steps from ``start`` to each reachable name."""
    spark = e.sparkSession
    ensure_checkpoint_dir(spark)
    steps = e.select("person", "friend").checkpoint()
    reached = spark.createDataFrame([(start, 0)], "person string, hops int").checkpoint()
    frontier = reached
    for i in count(1):
        nxt = (
            steps.join(frontier.select("person"), "person")
            .select(F.col("friend").alias("person"))
            .distinct()
            .join(reached.select("person"), "person", "left_anti")
            .select("person", F.lit(i).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.union(nxt).checkpoint()
        frontier = nxt
    return reached
