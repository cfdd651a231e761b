"""Mix sources to target weights by budgets in a tree, such as domain, language, source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.storage import small_side, stored

#: About so many documents of a leaf are put in exact order; those before and after aren't.
ORDERED_ROWS = 1000


def share_budgets(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its nodes in proportion to their ``weight``.

    No node gets more than its ``capacity``. What it can't use goes to its siblings, again by
    weight. Replaces ``budget`` by the node's own.
    """
    group = Window.partitionBy(*parents)
    by_fill = group.orderBy(F.col("capacity") / F.col("weight"), F.col("weight"), F.col("node"))
    before = F.coalesce(F.sum("capacity").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("rate", (F.col("budget") - before) / weights)
    open_rate = F.max(F.when(F.col("rate") < F.col("capacity") / F.col("weight"), F.col("rate"))).over(group)
    given = F.least("capacity", F.coalesce(open_rate * F.col("weight"), F.col("capacity")))
    return nodes.withColumn("budget", F.greatest(given, F.lit(0.0))).drop("rate")


def token_count(text: Column) -> Column:
    """Words of a text, and one token for its end."""
    words = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "\\s+", " "))
    return F.length(words) - F.length(F.replace(words, F.lit(" "))) + F.when(words == "", 1).otherwise(2)


def mix_sources(
    docs: DataFrame,
    tree: dict[str, Column],
    weights: dict[tuple[str | None, ...], float],
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents so that the tokens of each branch of a tree match target weights.

    ``tree`` names the levels from the top, each with its column of ``docs``; ``weights`` maps
    paths (one value for each level down to the node, None for any) to weights, 1 where it has none.
    ``total_share`` of the tokens of ``docs`` are dealt out from the top. A branch can take
    each of its documents ``max_epochs`` times at most; what it can't use goes to its
    siblings first, and to its parent's siblings only if they can't use it either.

    A leaf takes whole epochs, then the first documents of the next one, whose order depends
    on ``seed``, as long as they fit. Returns all columns of ``docs``, ``tokens`` and
    ``epoch`` (from 1): one row for each time a document is taken.

    Null levels form a branch named ``none``. Null texts have one token. Rows with the same
    id stand together in every epoch. Columns of ``docs`` named like the added ones are
    replaced.
    """
    levels = [f"_level{i}" for i in range(len(tree))]
    marked = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("id"),
        token_count(F.col(text_col)).cast("long").alias("tokens"),
        *[F.coalesce(v.cast("string"), F.lit("none")).alias(c) for c, v in zip(levels, tree.values())],
    )
    known = stored(marked.select("id", "tokens", *levels), "token-counts")

    leaves = known.groupBy(*levels).agg(F.sum("tokens").alias("held"), F.count("*").alias("rows"))
    leaves = stored(leaves, "leaves")
    total = float(leaves.agg(F.sum("held")).first()[0] or 0) * total_share
    budgets = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg((F.sum("held") * max_epochs).cast("double").alias("capacity"))
        weight = F.lit(1.0)
        for key, value in weights.items():
            if len(key) == depth:
                same = F.lit(True)
                for column, part in zip(path, key):
                    same = same if part is None else same & (F.col(column) == part)
                weight = F.when(same, float(value)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight).where("weight > 0").withColumn("node", F.col(path[-1]))
        nodes = nodes.join(budgets, path[:-1]) if budgets else nodes.withColumn("budget", F.lit(total))
        budgets = share_budgets(nodes, path[:-1]).select(*path, "budget")

    # Whole epochs, and what is left for a part of the next one.
    plan = leaves.join(budgets, levels).withColumn("whole", F.floor(F.col("budget") / F.col("held") + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("held"), F.lit(0.0)))
    plan = stored(plan, "leaf-plan")
    turn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("whole"), "id"), 1)

    # The order within an epoch is cut into slices; only the slice where the budget ends is sorted.
    most = plan.agg(F.max("rows")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(most / ORDERED_ROWS)))
    placed = known.join(small_side(plan.select(*levels, "whole", "rest")), levels).withColumn("turn", turn)
    placed = placed.withColumn("slice", F.shiftrightunsigned("turn", 63 - bits) if bits else F.lit(0).cast("long"))
    slices = placed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    upto = F.sum("sum").over(Window.partitionBy(*levels).orderBy("slice"))
    slices = slices.withColumn("before", upto - F.col("sum"))
    last = slices.where("before <= rest and before + sum > rest").select(*levels, "slice", "before")
    tail = placed.join(small_side(stored(last, "last-slices")), [*levels, "slice"])
    used = F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("turn"))
    tail = tail.withColumn("used", used).groupBy(*levels).agg(
        F.max(F.when(F.col("used") <= F.col("rest"), F.col("turn"))).alias("cut"), F.min("slice").alias("slice")
    )
    start = F.shiftleft("slice", 63 - bits) if bits else F.lit(0).cast("long")
    plan = plan.join(tail.select(*levels, F.coalesce("cut", start - 1).alias("cut")), levels, "left")
    plan = small_side(stored(plan.select(*levels, "whole", F.coalesce("cut", F.lit(-1)).alias("cut")), "leaf-cuts"))

    taken = marked.join(plan, levels)
    times = (F.col("whole") + (turn <= F.col("cut")).cast("int")).cast("int")
    taken = taken.withColumn("times", times).where("times > 0")
    taken = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("times"))))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("tokens", "epoch")]
    return taken.select(*kept, "tokens", "epoch")
