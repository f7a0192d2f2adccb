"""What a chain of filters removes in every order in which it could run.

A row that fails some of the filters is removed by the first of these in the
order, so only the set of failed filters matters. Orders are numbered by their
Lehmer rank, which is their place in the sorted list of all orders. Orders that
begin with the same filters have consecutive ranks. So the orders in which a
given set of failures ends at a given step are a few intervals of ranks: one for
each beginning with passed filters and one failed filter behind them. Each set's
count is added where an interval starts and taken off behind its end, and one
running sum over the ranks gives all orders' removals.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.rows import written


def lehmer_rank(beginning: tuple[int, ...], n: int) -> int:
    """The rank of the first order of ``n`` filters that has this beginning."""
    left, rank = list(range(n)), 0
    for step, x in enumerate(beginning, 1):
        rank += left.index(x) * factorial(n - step)
        left.remove(x)
    return rank


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """``mask``, ``step``, ``first`` and ``stop`` for every set of failures of ``n`` filters.

    Bit i of a mask stands for filter i. In the orders with ranks from ``first``
    to before ``stop``, a row that fails these filters is removed at ``step``.
    """
    found = []
    for mask in range(1, 2**n):
        passed = [i for i in range(n) if not mask >> i & 1]
        failed = [i for i in range(n) if mask >> i & 1]
        for step in range(1, len(passed) + 2):
            for beginning in permutations(passed, step - 1):
                for x in failed:
                    first = lehmer_rank((*beginning, x), n)
                    found.append((mask, step, first, first + factorial(n - step)))
    return found


def order_audit(counts: DataFrame, names: str, tallies: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes in each part of a table, for every order and step.

    ``counts`` has ``part``, ``mask`` (the failed filters, bit i for the i-th
    letter of ``names``), ``rows`` and the ``tallies``, all counts that are summed.
    Rows with equal part and mask may repeat. One row per part, ``filter_order``
    and ``step``, whose filter is that letter of the order:

    - ``kept``: rows left after the step; ``removed``: rows that it removes;
    - ``redundant``: rows that fail its filter but were removed before;
    - ``unique_fails``: rows that fail its filter and no other;
    - ``<tally>_lost``: the tally's sum over the removed rows;
    - ``shapley``: what the filter removes, summed over all orders.

    Parts without a failing row have zeros; without counts there are no rows.
    The number of filters sets the result's size for each part, so use few (5 have 120 orders).
    """
    n, spark = len(names), counts.sparkSession
    sums = ("rows", *tallies)
    masks = counts.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in sums])
    changes = [(m, s, at, sign) for m, s, first, stop in removal_intervals(n) for at, sign in ((first, 1), (stop, -1))]
    # Its size depends on the number of filters alone.
    changes = F.broadcast(spark.createDataFrame(changes, "mask int, step int, rank int, sign int"))
    changed = masks.join(changes, "mask").groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in sums])

    has = [F.col("mask").bitwiseAND(1 << i) != 0 for i in range(n)]
    totals = masks.groupBy("part").agg(
        F.sum("rows").alias("all"),
        F.array(*[F.coalesce(F.sum(F.when(has[i], F.col("rows"))), F.lit(0)) for i in range(n)]).alias("failing"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("mask") == 1 << i, F.col("rows"))), F.lit(0)) for i in range(n)]).alias("alone"),
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    grid = totals.select("*", F.posexplode(orders).alias("rank", "filter_order")).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    so_far = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = grid.join(changed, ["part", "step", "rank"], "left").withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in sums})
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    number = F.instr(F.lit(names), letter)
    steps = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return removed.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("rows").over(steps)).alias("kept"),
        F.col("rows").alias("removed"),
        (F.element_at("failing", number) - F.col("rows")).alias("redundant"),
        F.element_at("alone", number).alias("unique_fails"),
        *[F.col(c).alias(f"{c}_lost") for c in tallies],
        F.sum("rows").over(Window.partitionBy("part", letter)).alias("shapley"),
    )


#: One letter for each filter of texts, in the order of the bits that they set.
TEXT_FILTERS = "ABCDE"


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many texts of each language fail which filters, as ``order_audit`` takes them.

    A text fails A with under 100 words, B if under 80 % of its words are
    different, C if capitals A-Z are over 10 % of its characters, D if it has one
    of ``#$%&*|``, and E if a row with a smaller ``doc_id`` has the same text.
    Words are runs of characters other than space and the control characters
    from tab to carriage return. ``good`` and ``toxic`` count the rows that
    ``labels`` gives the quality 1 and the toxicity 1.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. A null text is empty; a null
    language is the empty one. Of equal texts exactly one passes E, also where
    ids are equal; a null id counts as the largest. Equal texts are counted
    before they are shuffled, so a text that very many rows share is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "").alias("words"))
    n_words = F.size("words")
    failed = [
        n_words < 100,
        100 * F.size(F.array_distinct("words")) < 80 * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(failed)), F.lit(0))
    checked = rows.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    kinds = ["mask", "part", "good", "toxic"]
    marked = checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    alike = written(marked.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("id")))

    # All rows count as repeats; then the first one of each text is moved to those that are none.
    repeat = F.col("mask") + (1 << len(failed))
    firsts = alike.groupBy("digest").agg(F.min(F.struct("id", *kinds)).alias("first")).select("first.*")
    counted = (
        alike.select(repeat.alias("mask"), *kinds[1:], "rows")
        .unionByName(firsts.select(repeat.alias("mask"), *kinds[1:], F.lit(-1).alias("rows")))
        .unionByName(firsts.select(*kinds, F.lit(1).alias("rows")))
    )
    return counted.select("part", "mask", "rows", (F.col("good") * F.col("rows")).alias("good"), (F.col("toxic") * F.col("rows")).alias("toxic"))
